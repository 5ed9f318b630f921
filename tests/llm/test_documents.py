"""Operations on document texts against brute force.  All texts are made up for the tests."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kerbside.llm import contamination, packing, quality, repeated_passages, similar_sets, token_files, tokens

SCHEMA = "text string, doc_id long, row long, number int"  # clashing names on purpose
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"p{i}" for i in range(50))
TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "Two words"), (5, "Two words"), (None, "Two words"), (6, "two WORDS"),
    (7, f"before {PASSAGE} after"), (8, f"{PASSAGE} in another text é É"), (9, "x " * 80), (10, "x " * 60 + "y"),
    (11, " ".join(f"w{i}" for i in range(3000))), (12, " ".join(f"w{i}" for i in range(2990))), (13, "tail. <|endoftext|> 'll  　x  \n  y"),
]


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(text, id, 7, 7) for id, text in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(documents, nothing):
    found = sorted(map(str, repeated_passages.remove_repeated(documents).select("doc_id", "n_words", "n_removed", "kept").collect()))
    split = [(id, WORD.findall(text or "")) for id, text in TEXTS]
    count = Counter(tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34))
    expected = []
    for id, w in split:
        gone = {k for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.append(f"Row(doc_id={id}, n_words={len(w)}, n_removed={len(gone)}, kept={kept!r})")
    assert found == sorted(expected)
    assert repeated_passages.remove_repeated(nothing).count() == 0


@pytest.mark.parametrize("unit", [4_000_000, 1000])  # the small unit cuts clusters into blocks
def test_near_duplicates(documents, nothing, unit):
    rows = similar_sets.near_duplicates(documents, shingle_words=3, similarity=0.9, unit_shingles=unit).collect()
    sizes = {4: 1, 5: 1, 6: 1, 11: 2998, 12: 2988, 1: 0, 2: 0, 3: 0, None: 1}
    groups = {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, None: 5, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: 11, 13: 13}
    assert len(rows) == len(TEXTS)
    assert all(groups[r.doc_id] == r.component_id for r in rows)
    assert all(sizes[r.doc_id] == r.n_shingles for r in rows if r.doc_id in sizes)
    assert similar_sets.near_duplicates(nothing).count() == 0


def test_linked_sets_against_all_pairs():
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 60, 60, dtype=np.uint64)
    sets = [np.unique(np.where(random.random(60) < 0.04, random.integers(0, 1 << 60, 60, dtype=np.uint64), base)) for _ in range(80)]
    up = list(range(80))
    for a in range(80):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 10 * shared >= 9 * (len(sets[a]) + len(sets[b]) - shared):
                x, y = up[a], up[b]
                up = [min(x, y) if z in (x, y) else z for z in up]
    found = dict(similar_sets.linked_sets(np.arange(80), sets, similar_sets.Fraction(9, 10)))
    assert [found.get(i, i) for i in range(80)] == up


def test_only_similar_sets_share_telling_parts():
    # As with very many documents, the table tells nothing about rarity.
    random, ranks, keep = np.random.default_rng(5), np.zeros(1 << similar_sets.SLOT_BITS, np.uint8), similar_sets.Fraction(9, 10)
    draw = lambda n: random.integers(0, 1 << 64, n, dtype=np.uint64)
    parts = lambda *found: set(similar_sets.telling_parts(np.unique(np.concatenate(found)), ranks, keep).tolist())
    alike = 0
    for n in range(10, 300):
        text, phrases = draw(n), draw(n // 4)
        assert parts(text) & parts(text[n // 10:])
        assert parts(text) & parts(text, draw(n // 9))
        alike += bool(parts(phrases, draw(n)) & parts(phrases, draw(n)))
    assert alike < 29  # a tenth of the pairs that only share phrases


def test_contamination(spark, documents, nothing):
    items = [(1, " ".join(f"p{i}" for i in range(10, 30))), (2, "two words"), (3, None), (4, "w5 w6"), (None, "ONE")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for id, text in TEXTS:
        w, hit, names = word.findall(low(text)), set(), set()
        for item, passage in items:
            p = word.findall(low(passage))
            for window in {tuple(p[i : i + 13]) for i in range(max(1, len(p) - 12))} - {()}:
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i : i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        names |= {str(item)} - {"None"}
        expected.append(str((id, len(w), len(hit), sorted(names))))
    for most in (200_000, 3):  # at once, and in parts
        found = contamination.contamination(documents, benchmark, broadcast_windows=most)
        assert sorted(str(tuple(r)) for r in found.collect()) == sorted(expected)
    assert contamination.contamination(nothing, benchmark).count() == 0
    assert contamination.contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_tokens_and_record_files(documents, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    counter = tokens.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    encoder = tokens.Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    ids = lambda tokenizer, text: tokenizer.encode(text or "", add_special_tokens=False).ids
    counted = tokens.token_counts(documents, f"{folder}/byte_bpe_50k.json").collect()
    assert sorted(map(str, map(tuple, counted))) == sorted(str((id, len((t or "").encode()), len(ids(counter, t)))) for id, t in TEXTS)
    files = token_files.write_tokens(documents, f"{folder}/word_bpe_49k.json", end_id=2)
    read = token_files.read_tokens(files).orderBy("start").collect()
    assert [r.start for r in read] == [0, *np.cumsum([r.n_tokens for r in read])[:-1]]
    assert Counter((r.id, zlib.crc32(r.tokens)) for r in read) == Counter((id, zlib.crc32(np.array(ids(encoder, t) + [2], "<u4").tobytes())) for id, t in TEXTS)
    assert token_files.read_tokens(token_files.write_tokens(nothing, f"{folder}/word_bpe_49k.json", end_id=2)).count() == 0


def test_remembered_pieces_are_few_and_the_common_ones():
    asked = []
    known = tokens.Remembered(lambda piece: asked.append(piece) or len(piece))
    for i in range(450_000):
        assert known[" the"] == 4 and known[str(i)] == len(str(i))
    assert asked.count(" the") == 1 and len(known) + len(known.before) <= 200_000
    long = "x" * 100_000
    assert known[long] == 100_000 and long not in known


def test_a_damaged_record_is_found():
    record = bytearray(token_files.framed(b"abcdef"))
    assert token_files.unframed(bytes(record)) == b"abcdef"
    record[14] ^= 1
    with pytest.raises(ValueError):
        token_files.unframed(bytes(record))


def test_bucket_lengths_are_optimal():
    from itertools import combinations

    random = np.random.default_rng(1)
    for _ in range(20):
        counts = random.integers(0, 5, 12)
        counts[11] = 1
        pad = lambda bounds: sum(n * (min(b for b in bounds if b >= i) - i) for i, n in enumerate(counts) if i and n)
        best = min(pad([*cut, 11]) for k in range(3) for cut in combinations(range(1, 11), k))
        assert pad(packing.best_lengths(counts, 3)) == best


def test_packing(spark, nothing):
    rows = [(i % 40, n) for i, n in enumerate([0, None, 1, 5000, 2048, 2049] + list(range(1, 300)))]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), batch_tokens=4096).toPandas()
    assert packed.n_tokens.sum() == sum(n or 0 for _, n in rows)
    real = packed.dropna(subset="batch")
    assert len(packed) - len(real) == 2 and (real.n_tokens <= real.padded).all()
    sizes = real.groupby(["padded", "batch"]).size().reset_index(name="n")
    assert (sizes.n * sizes.padded <= 4096).all()
    last = sizes.groupby("padded").batch.transform("max")
    assert (sizes.n == 4096 // sizes.padded)[sizes.batch < last].all()
    assert packing.pack(nothing, tokens="number").count() == 0


def test_quality(spark, documents, nothing, tables_small):
    texts = spark.read.parquet(f"{tables_small}/documents.parquet")
    labels = spark.read.parquet(f"{tables_small}/labels.parquet")
    model = quality.learn(texts, labels.where("doc_id % 5 <> 0"))
    held = quality.quality_scores(texts, model).join(labels.where("doc_id % 5 = 0"), "doc_id").toPandas()
    assert ((held.score >= 0.3) == (held.quality == 1)).mean() > 0.93
    odd = quality.quality_scores(documents, model).collect()
    assert len(odd) == len(TEXTS) and all(0 <= r.score <= 1 for r in odd)
    assert quality.quality_scores(nothing, quality.learn(nothing, labels)).count() == 0
