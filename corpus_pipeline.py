"""From raw documents to training batches, in five stages.

Each stage takes ``(spark, docs, tables_folder)`` and works on all that the one before kept.
All but the last return the columns of ``docs``, whatever further columns it has and whatever
their names.  Null and repeated ids, repeated rows and empty tables are fine everywhere.
``run`` writes every stage's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from kerbside.llm import packing, quality, repeated_passages, similar_sets, tokens
from kerbside.llm.contamination import contamination, text_key
from kerbside.llm.queries import contaminated, quality_model, tokenizer_file
from kerbside.llm.tables import written
from kerbside.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """``stage`` with all columns but id and text under neutral names, so that none clashes with its own."""

    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        names = {c: c if c in ("doc_id", "text") else f"carried_{i}" for i, c in enumerate(docs.columns)}
        kept = stage(spark, docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())), root)
        return kept.select(*(F.col(name).alias(c) for c, name in names.items()))

    return renamed


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the classifier rejects.

    Null texts and texts of under three bytes resemble no good document, so they go.
    """
    return docs.where(quality.scorer(spark, quality_model(spark, docs, root))("text") >= 0.3)


@keeping_columns
def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents are told apart by id and text together, since ids may be null or repeated.  Texts
    without words resemble nothing, so all of them stay.
    """
    groups = similar_sets.near_duplicates(docs, keys=True).where("group_key is not null")
    least = groups.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("least"))
    worded = F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    # repeated rows share a key: one of each is left before the join
    rows = docs.where(worded).withColumn("row_key", similar_sets.row_key("doc_id", "text")).dropDuplicates(["row_key"])
    return rows.join(least.select("least.row_key"), "row_key", "left_semi").select(*docs.columns).union(docs.where(~worded))


@keeping_columns
def _cut(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return repeated_passages.remove_repeated(docs, keep_layout=True, carry=others).withColumnRenamed("kept", "text")


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts.

    Every document stays, if need be with an empty text; null texts become empty.  ``n_chars``
    becomes the length of what is left.
    """
    return _cut(spark, docs, root).withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


@keeping_columns
def uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold benchmark passages, but no other texts under their ids.

    Documents without words hold none, so they stay.
    """
    found = contamination(docs, read_table(spark, root, "benchmark"), keys=True).where(contaminated())
    dropped = found.select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_text")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (text_key("text") == F.col("dropped_text"))
    return docs.join(dropped, same, "left_anti")


def batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' token sequences into batches.

    One row per sequence, as ``packing.pack`` gives them.  Documents without text give one row
    of no tokens, in no batch.
    """
    return packing.pack(tokens.token_counts(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", uncontaminated),
    ("packing", batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
