"""Training batches of sequences of like length, with as little padding as can be.

Every sequence of a batch is padded to its bucket's length.  Dynamic programming over the
histogram of all lengths finds the bucket lengths with the least padding in all.  Batches then
fill up to a budget of padded tokens inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from kerbside.llm.tables import written

# Sequences that one task numbers at a time.
NUMBERED = 20_000


def best_lengths(counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths that pad least; ``counts[n]`` sequences have ``n`` tokens.

    At most ``buckets`` lengths, ascending; the last is the longest length that occurs.
    """
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return []
    many = np.concatenate([[0.0], np.cumsum(counts[lengths], dtype=np.float64)])
    tokens = np.concatenate([[0.0], np.cumsum(counts[lengths] * lengths.astype(np.float64))])
    # padding[i, j]: one bucket from the i-th length up to the j-th, included
    padding = lengths[None, :] * (many[None, 1:] - many[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    padding[np.tril_indices(len(lengths), -1)] = np.inf
    # One more bucket never pads more, so as many as allowed are used.
    best, cuts = padding[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        longer = best[:-1, None] + padding[1:, :]
        cuts.append(np.argmin(longer, axis=0))
        best = longer[cuts[-1], np.arange(len(lengths))]
    at = len(lengths) - 1
    found = [int(lengths[at])]
    for cut in reversed(cuts):
        at = int(cut[at])
        found.append(int(lengths[at]))
    return found[::-1]


def pack(
    counted: DataFrame, id: str = "doc_id", tokens: str = "n_tokens", context: int = 2048, buckets: int = 16, batch_tokens: int = 65_536
) -> DataFrame:
    """Batches for documents with known token counts: one row per sequence.

    A document of more than ``context`` tokens gives several sequences, all but the last full.
    Columns: ``id``, ``part`` (from 0), ``n_tokens``, ``padded`` (the bucket's length) and
    ``batch``, a number inside the bucket.  ``padded`` times the sequences of a batch is at most
    ``batch_tokens``, and all batches of a bucket but the last are full.  A document without
    tokens, or with a null count, gives one row of 0 tokens in no batch.  Repeated rows are
    packed each; null ids stay; other columns are ignored.
    """
    if batch_tokens < context:
        raise ValueError("a batch must have room for one sequence")
    whole = counted.select(F.col(id).alias("id"), F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long").alias("all"))
    parts = whole.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("all") / context) - 1, F.lit(0)).cast("int"))))
    sequences = written(parts.select("id", "part", F.least(F.col("all") - F.col("part") * F.lit(context), F.lit(context)).alias("n_tokens")), "sequences")

    # at most one row per length up to the context
    counts = np.zeros(context + 1, np.int64)
    for row in sequences.groupBy("n_tokens").count().collect():
        counts[row["n_tokens"]] = row["count"]
    lengths = best_lengths(counts, buckets)
    if not lengths:
        return sequences.select(F.col("id").alias(id), "part", "n_tokens", F.lit(None).cast("long").alias("padded"), F.lit(None).cast("long").alias("batch"))

    padded, deals = F.when(F.lit(False), 0), F.when(F.lit(False), 0)
    shorter = 0
    for length in lengths:
        fits = (F.col("n_tokens") > shorter) & (F.col("n_tokens") <= length)
        padded = padded.when(fits, length)
        deals = deals.when(fits, -(-int(counts[shorter + 1 : length + 1].sum()) // NUMBERED))
        shorter = length
    # A bucket's sequences are numbered in shares, each from where the shares before it end.
    dealt = sequences.withColumn("padded", padded.cast("long")).withColumn("share", F.pmod(F.xxhash64("id", "part"), deals.cast("long")))
    sizes = dealt.where("padded is not null").groupBy("padded", "share").count()
    before = F.sum("count").over(Window.partitionBy("padded").orderBy("share")) - F.col("count")
    sizes = sizes.select("padded", "share", before.alias("before"))
    order = Window.partitionBy("padded", "share").orderBy(F.xxhash64("part", "id"), "id", "part")
    full = dealt.where("padded is not null").withColumn("place", F.row_number().over(order) - 1).join(sizes, ["padded", "share"])
    batch = F.floor((F.col("before") + F.col("place")) / F.floor(F.lit(batch_tokens) / F.col("padded")))
    return full.select(F.col("id").alias(id), "part", "n_tokens", "padded", batch.cast("long").alias("batch")).unionByName(
        dealt.where("padded is null").select(F.col("id").alias(id), "part", "n_tokens", "padded", F.lit(None).cast("long").alias("batch")))
