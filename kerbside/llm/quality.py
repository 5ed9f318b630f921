"""Quality of documents by votes of their nearest labelled neighbours.

A text is described by its three-byte sequences: hashed counts, weighted by how telling each
is, and projected on the leading directions of the labelled sample (latent semantic
analysis).  One more direction says how many words just repeat the one before.  That catches
shouting, symbols behind words, lists and endless repetition in any language.  The labelled vectors are few enough to go to
every task, which compares each document with all of them, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from kerbside.llm.words import array_slices, slices, text_bytes, words

FEATURES = 2048
# How strongly repetition counts beside the latent vector, whose length is 1.
_REPEATS = 2.0
_BLOCK = 512


def placed(latent: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Vectors of length 1 from latent vectors and repetition."""
    return _unit(np.hstack([_unit(latent), _REPEATS * repeats[:, None]]))


class Neighbours(NamedTuple):
    """Labelled documents in latent space, and how to get there."""

    weight: np.ndarray  # per feature
    axes: np.ndarray  # features by dimensions
    vectors: np.ndarray  # labelled documents by dimensions, of length 1
    labels: np.ndarray


def features(texts: pa.Array) -> np.ndarray:
    """Counts of hashed three-byte sequences per text, on a logarithmic scale."""
    data, at = text_bytes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for a in range(0, len(texts), 64):
        b = min(a + 64, len(texts))
        x = data[at[a] : at[b]].astype(np.uint32)
        if len(x) < 3:
            continue
        code = ((x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]) * np.uint32(2654435761)) >> np.uint32(21)
        starts = np.repeat(np.arange(b - a, dtype=np.int64), np.diff(at[a : b + 1]))
        one_text = starts[:-2] == starts[2:]
        counts = np.bincount((starts[:-2] * FEATURES + code)[one_text], minlength=(b - a) * FEATURES)
        out[a:b] = np.log1p(counts).reshape(b - a, FEATURES)
    return out


def repetition(texts: pa.Array) -> np.ndarray:
    """Square root of the share of words that repeat the one before."""
    found = words(texts, fold_case=True)
    again = np.append(False, found.hash[1:] == found.hash[:-1]) if len(found.hash) else np.zeros(0, bool)
    inner = found.first[:-1][np.diff(found.first) > 0]
    again[inner] = False
    counts = np.diff(np.append(0, np.cumsum(again))[found.first])
    return np.sqrt(counts / np.maximum(np.diff(found.first), 1)).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def learn(
    documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
    per_class: int = 1500, dimensions: int = 64,
) -> Neighbours:
    """Fit on at most ``per_class`` labelled documents of each class (0 and 1).

    The bound keeps what is collected and broadcast at a few megabytes; which documents are
    taken depends on a hash of their id.  Rows of ``labels`` with a null id or label are
    ignored; of repeated ids the smallest label counts.  Without any labelled document every
    text scores 0.
    """
    known = labels.where(F.col(id).isNotNull() & F.col(label).isin(0, 1)).groupBy(id).agg(F.min(label).alias("label"))
    known = known.withColumn("draw", F.pmod(F.xxhash64(id), F.lit(1 << 30)))
    # of a large class, only draws low enough for about twice the wanted number are ranked
    drawn = F.lit(False)
    for row in known.groupBy("label").count().collect():
        drawn |= (F.col("label") == row["label"]) & (F.col("draw") <= 2 * per_class * (1 << 30) // row["count"])
    ranked = known.where(drawn).withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("draw", id)))
    chosen = ranked.where(F.col("place") <= per_class).select(F.col(id).alias("known"), "label")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            described = np.hstack([features(part.column(0)), repetition(part.column(0))[:, None]])
            rows = [x.tobytes() for x in described.astype(np.float16)]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(rows, pa.binary())], ["label", "features"])

    # at most two classes of per_class ids
    taken = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("known"))
    rows = taken.select("text", F.col("label").cast("int")).mapInArrow(describe, "label int, features binary").collect()
    if not rows:
        return Neighbours(np.zeros(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    rows.sort(key=lambda row: (row.label, row.features))
    labels_known = np.array([row.label for row in rows], np.float32)
    x = np.empty((len(rows), FEATURES + 1), np.float32)
    for i, row in enumerate(rows):
        x[i] = np.frombuffer(row.features, np.float16)
    x, repeats = x[:, :-1], x[:, -1].copy()
    weight = np.log((1 + len(x)) / (1 + np.count_nonzero(x, axis=0))).astype(np.float32) + 1
    x *= weight
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    return Neighbours(weight, axes := leading_axes(x, dimensions), placed(x @ axes, repeats), labels_known)


def leading_axes(x: np.ndarray, dimensions: int, rounds: int = 12) -> np.ndarray:
    """The directions that the rows of ``x`` spread over most, by subspace iteration."""
    axes = np.random.default_rng(0).normal(size=(x.shape[1], min(dimensions, *x.shape))).astype(np.float32)
    for _ in range(rounds):
        axes, _ = np.linalg.qr(x.T @ (x @ axes))
    return axes


def vote(model: Neighbours, texts: pa.Array, nearest: int, sharpness: float) -> np.ndarray:
    """Share of label 1 among the nearest labelled documents, weighted by similarity."""
    if not len(model.labels):
        return np.zeros(len(texts))
    place = placed((features(texts) * model.weight) @ model.axes, repetition(texts))
    out = np.zeros(len(texts))
    for a in range(0, len(texts), _BLOCK):
        near = place[a : a + _BLOCK] @ model.vectors.T
        k = min(nearest, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        pull = np.maximum(np.take_along_axis(near, best, 1), 0).astype(np.float64) ** sharpness
        total = pull.sum(1)
        out[a : a + _BLOCK] = np.where(total > 0, (pull * model.labels[best]).sum(1) / np.where(total > 0, total, 1), 0)
    return np.clip(out, 0, 1)


def scorer(spark: SparkSession, model: Neighbours, nearest: int = 15, sharpness: float = 16.0) -> Callable[[str], Column]:
    """A column function: the score of a text column, from 0 to 1 (higher: better).

    Only the text goes to Python, and only the score comes back.  Null texts and texts of under
    three bytes resemble nothing and score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(vote(shared.value, part, nearest, sharpness) for part in array_slices(texts))]))

    return score


def quality_scores(documents: DataFrame, model: Neighbours, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score`` (see ``scorer``) for every whole text.

    Every row comes back, whatever its id; other columns are ignored.
    """
    return documents.select(id, scorer(documents.sparkSession, model)(text).alias("score"))
