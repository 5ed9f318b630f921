"""Stages of the document pipeline on null and repeated ids, and on extra columns.  All texts are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline

CLASHING = ["score", "row_key", "n_words", "kept", "dropped_id", "carried_0", "other name"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)


def frame(spark, rows):
    return spark.createDataFrame([(id, text, None, None, len(text or ""), *(f"{c} {id}" for c in CLASHING)) for id, text in rows], SCHEMA)


def words(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def prose(seed):
    return " ".join(random.Random(seed).choices("the river carried small boats past quiet towns where people sold bread and talked of rain".split(), k=60))


def held(table):
    """Id and text of each row, whose other columns must have stayed with it."""
    assert table.columns == [field.split(" ", 1)[0] if "`" not in field else field.split("`")[1] for field in SCHEMA.split(", ")]
    rows = table.collect()
    assert all(row[c] == f"{c} {row.doc_id}" for row in rows for c in CLASHING)
    assert all(row.n_chars == len(row.text or "") for row in rows)
    return Counter((r.doc_id, r.text) for r in rows)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    good = [(i, prose(i)) for i in range(60)]
    poor = [(i, "$$ !! " * (20 + i % 7)) for i in range(60, 120)]
    frame(spark, good + poor + [(500, prose(3)), (None, prose(501)), (None, None)]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, words("q", 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_good_quality_drops_what_resembles_poor_texts(spark, root):
    good, poor = [(None, prose(900)), (200, prose(901)), (200, prose(901))], [(None, "$$ !! " * 33), (8, None), (9, "")]
    known = spark.read.parquet(f"{root}/documents.parquet").where("doc_id < 120")
    kept = held(corpus_pipeline.good_quality(spark, known.union(frame(spark, good + poor)), root))
    assert {id for id, _ in kept if id not in (None, 200)} == set(range(60))
    assert Counter({row: n for row, n in kept.items() if row[0] in (None, 200)}) == Counter(good)


def test_one_of_each_keeps_all_that_resemble_nothing(spark):
    alone = [(None, words("a")), (None, words("b")), (3, words("c")), (3, words("d")), (None, None), (None, None), (4, " \n"), (4, "")]
    groups = [(None, words("e")), (7, words("e")), (6, words("E")), (8, words("f")), (8, words("f")), (None, words("g")), (None, words("g"))]
    kept = held(corpus_pipeline.one_of_each(spark, frame(spark, alone + groups), ""))
    assert kept == Counter(alone + [(6, words("E")), (8, words("f")), (None, words("g"))])


def test_without_repeats_cuts_shared_passages(spark):
    rows = [(1, f"a {words('p')} b"), (None, f"{words('p')}\nc"), (2, "x\ty"), (3, None), (2, words("z"))]
    assert held(corpus_pipeline.without_repeats(spark, frame(spark, rows), "")) == Counter([(1, "a b"), (None, "c"), (2, "x\ty"), (3, ""), (2, words("z"))])


def test_only_contaminated_texts_go(spark, root):
    clean = [(None, words("a")), (None, None), (5, words("b")), (5, words("b")), (6, words("c"))]
    found = [(None, words("q", 20)), (5, words("q", 20)), (5, words("q", 20)), (7, words("q", 30))]
    assert held(corpus_pipeline.uncontaminated(spark, frame(spark, clean + found), root)) == Counter(clean)


def test_batches_hold_every_document(spark, root):
    packed = corpus_pipeline.batches(spark, frame(spark, [(1, words("a")), (None, "x"), (None, "x"), (2, None)]), root).collect()
    assert Counter(row.doc_id for row in packed) == Counter([1, None, None, 2])
    assert [row.batch for row in packed if row.doc_id == 2] == [None]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, root, name, stage):
    assert stage(spark, frame(spark, []), root).count() == 0


def test_all_stages(spark, root):
    kept = corpus_pipeline.run(spark, root).collect()
    # copies meet in one group, and no text of poor quality is left
    assert {row.doc_id for row in kept} == {*range(60), None}
