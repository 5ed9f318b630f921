"""Byte-pair encoding and matched tokens against the tokenizer libraries.  All texts are made up for the tests."""

import base64
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from kerbside.llm import alignment, byte_pairs
from kerbside.llm.tokens import BYTE_LEVEL_PATTERN

ODD = [None, "", " ", "  ", "a ", "\n", "x▁y", "<s> </s> <|endoftext|> <unk>", "don't  stop　now", "\x1c\x85\0", "é́ 中文 👍🏽 Ⅷ ١٢٣", "a" * 700, "ab" * 300 + " c"]


def texts(n):
    rng = random.Random(4)
    letters = [chr(c) for c in range(32, 127)] * 3 + list("    \n\tüß中文字▁") + [chr(rng.randrange(0x100, 0xD000)) for _ in range(500)] + [chr(rng.randrange(0x10000, 0x2FFFF)) for _ in range(200)]
    return ODD + ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(n)] + ["the quick brown fox " * 20] * 3


def test_encoding_is_that_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    written = texts(3000)
    rows = spark.createDataFrame([(text, i, "x") for i, text in enumerate(written)], "text string, doc_id long, ids string")
    found = byte_pairs.encode_texts(rows, path, decoded=True).collect()
    assert sorted(row.doc_id for row in found) == list(range(len(written)))
    for row in found:
        text = written[row.doc_id]
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    assert byte_pairs.encode_texts(rows.limit(0), path).count() == 0


def test_long_parts_merge_as_short_ones_do(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        vocabulary = byte_pairs.Vocabulary(byte_pairs.read_ranks(file.read()))
    parts = ["".join(random.Random(i).choices("etaoin shr", k=5 + 9 * i)).encode() for i in range(25)]
    rows = vocabulary.encode(parts)
    monkeypatch.setattr(byte_pairs, "LONGEST_ROW", 0)
    assert vocabulary.encode(parts) == rows


def expected(text, a, b, spelt_a, spelt_b):
    """Tokens matched by the byte each covers, one byte at a time."""
    ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    owners = [[i for i, id in enumerate(ids) for _ in spelt[id]] for ids, spelt in ((ids_a, spelt_a), (ids_b, spelt_b))]
    if not text or any(b"".join(spelt[i] for i in ids) != f" {text}".encode() for ids, spelt in ((ids_a, spelt_a), (ids_b, spelt_b))):
        return 0, 0, 0, "", Counter()
    groups, last = [], (-1, -1)
    for i, j in zip(*owners):
        if i != last[0] and j != last[1]:
            groups.append((set(), set()))
        last = i, j
        groups[-1][0].add(i), groups[-1][1].add(j)
    text_of = lambda ids, chosen: ",".join(str(ids[i]) for i in sorted(chosen))
    links = Counter(ids_a[i] << 32 | ids_b[j] for i, j in set(zip(*owners)))
    return len(ids_a), len(ids_b), len(groups), ";".join(f"{text_of(ids_a, x)}|{text_of(ids_b, y)}" for x, y in groups), links


def test_matched_tokens(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        spelt_a = {id: token for token, id in byte_pairs.read_ranks(file.read()).items()}
    spelt_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(b))]
    rows = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts(1200))], "doc_id long, text string, block int").repartition(3)
    matched = alignment.aligned(rows, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    matched.write.parquet(f"{tmp_path}/matched")
    found = alignment.with_counts(spark.read.parquet(f"{tmp_path}/matched")).collect()

    right = [expected(text, a, b, spelt_a, spelt_b) for text in texts(1200)]
    count = Counter(pair for *_, links in right for pair in links)
    most = Counter()
    for pair, n in count.items():
        most[pair >> 32] = max(most[pair >> 32], n)
    assert sorted(row.doc_id for row in found) == list(range(len(right)))
    for row in found:
        *counts, links = right[row.doc_id]
        assert [row.n_a, row.n_b, row.n_groups, row.groups] == counts
        assert row.n_links == links.total()
        assert row.count_sum == sum(count[pair] * n for pair, n in links.items())
        assert row.n_best == sum(n for pair, n in links.items() if count[pair] == most[pair >> 32])
    nothing = alignment.aligned(rows.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert alignment.with_counts(nothing).count() == 0


@pytest.mark.parametrize("steps", [1, 3, 1000])
def test_pieces_of_a_merge_fit_together(steps):
    rng = np.random.default_rng(2)
    a, b = (np.append(np.sort(rng.choice(300, n, replace=False)) + 1, 301) for n in (120, 40))
    parts, whole = alignment.walk(a, b, steps), alignment.walk(a, b, 10_000)
    assert all((x == y).all() for x, y in zip(parts, whole))
    assert whole.group_a[-1] + 1 == len(set(a) & set(b))
    empty = alignment.walk(a[:0], b[:0], steps)
    assert [len(x) for x in empty] == [0, 0, 0, 0]
