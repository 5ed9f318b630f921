"""Ordered windows over long histories, split into time chunks.

A window partitioned by key alone sends each key's whole history to one task;
a key holding a large share of all rows then makes one task do that share of
the work.  These helpers run the same windows per (key, chunk), where the chunk
is a fixed slice of time, and carry what crosses a chunk boundary through a
small per-(key, chunk) summary:

* the previous row's and the next row's values (``lag`` / ``lead``), taken from
  the last row of the nearest earlier chunk and the first row of the nearest
  later chunk of the same key;
* running sums, offset by the total of all earlier chunks;
* running maxima, raised to the maximum of all earlier chunks.

The summary has one row per key and chunk, so its own window over a key is
small however large the key is, and joining it back moves only the summary.
The results equal the unsplit windows exactly.

``_chunk`` is a struct of the key's columns and the slice's number, never null as
a whole.  Rows are dealt out by it once (``deal``); windows and joins use it alone,
with plain equality, which for structs also holds between null fields.  So a bus
without a service number keeps its place and no row is shuffled again.

Both helpers read their input twice (the rows and their summary), so they
first materialise it once with a reliable checkpoint in the shared checkpoint
folder; otherwise each read would recompute everything upstream.  The
checkpoint keeps the input's partitioning and order, so no extra exchange follows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.sources.storage import checkpointed_in_place

CHUNK = "_chunk"


def same_keys(right: DataFrame, keys: list[str], how: str = "inner") -> Callable[[DataFrame], DataFrame]:
    """For ``DataFrame.transform``: join ``right`` on equal keys, where NULL equals NULL.

    A bus without a service number is a bus all the same; a plain join would drop it.
    """
    named = right.select(*[F.col(k).alias(f"_same_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    condition = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_same_{k}")) for k in keys])
    return lambda left: left.join(named, condition, how).drop(*[f"_same_{k}" for k in keys])


def deal(df: DataFrame, keys: list[str], ts: str, chunk_us: int) -> DataFrame:
    """``df`` with ``_chunk``, partitioned by it.

    The number of partitions is stated, so that Spark doesn't join small ones: it would then
    no longer know that a later join can keep the rows where they are.
    """
    number = F.floor(F.unix_micros(ts) / F.lit(chunk_us)).cast("long").alias("number")
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(CHUNK, F.struct(*keys, number)).repartition(partitions, CHUNK)


def _chunk_window(order: list[str]):
    return Window.partitionBy(CHUNK).orderBy(*order)


def _across(keys: list[str]):
    """A key's chunks in order, over their summary."""
    return Window.partitionBy(*[F.col(CHUNK)[k] for k in keys]).orderBy(F.col(CHUNK)["number"])


def neighbours(
    df: DataFrame, keys: list[str], order: list[str], lags: dict[str, str], leads: dict[str, str]
) -> DataFrame:
    """Add ``lag`` columns (out name -> source) and ``lead`` columns across chunk boundaries.

    ``order`` columns must be non-null and unique within a key; ``df`` comes from ``deal``
    with the same keys, by a time that doesn't decrease along ``order``.
    """
    df = checkpointed_in_place(df)
    w = _chunk_window(order)
    first = order[0]
    local = df.select(
        "*",
        F.lag(first).over(w).isNull().alias("_is_first"),
        F.lead(first).over(w).isNull().alias("_is_last"),
        *[F.lag(src).over(w).alias(f"_lag_{out}") for out, src in lags.items()],
        *[F.lead(src).over(w).alias(f"_lead_{out}") for out, src in leads.items()],
    )
    ordering = F.struct(*order)
    summary = df.groupBy(CHUNK).agg(
        *[F.max_by(src, ordering).alias(f"_last_{out}") for out, src in lags.items()],
        *[F.min_by(src, ordering).alias(f"_first_{out}") for out, src in leads.items()],
    )
    across = _across(keys)
    carry = summary.select(
        CHUNK,
        *[F.lag(f"_last_{out}").over(across).alias(f"_carry_lag_{out}") for out in lags],
        *[F.lead(f"_first_{out}").over(across).alias(f"_carry_lead_{out}") for out in leads],
    )
    joined = local.join(carry, CHUNK)
    return joined.select(
        *df.columns,
        *[F.when(F.col("_is_first"), F.col(f"_carry_lag_{out}")).otherwise(F.col(f"_lag_{out}")).alias(out)
          for out in lags],
        *[F.when(F.col("_is_last"), F.col(f"_carry_lead_{out}")).otherwise(F.col(f"_lead_{out}")).alias(out)
          for out in leads],
    )


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    sums: dict[str, Column],
    marked: dict[str, tuple[str, Column]] | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add running sums over each key's history, computed per chunk with carried offsets.

    ``sums`` maps an output name to the expression summed from the key's first row up
    to the current one.  ``marked`` maps an output name to ``(sum_name, condition)``:
    the running maximum of the finished sum ``sum_name`` over the rows where
    ``condition`` holds (for a non-decreasing sum, its value at the latest such row).
    ``materialize=False`` skips the checkpoint when ``df`` is already cheap to read twice.
    """
    marked = marked or {}
    if materialize:
        df = checkpointed_in_place(df)
    w = _chunk_window(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.select("*", *[F.sum(e).over(w).alias(f"_ls_{out}") for out, e in sums.items()])
    local = local.select(
        "*",
        *[F.max(F.when(cond, F.col(f"_ls_{name}"))).over(w).alias(f"_lm_{out}") for out, (name, cond) in marked.items()],
    )
    summary = local.groupBy(CHUNK).agg(
        *[F.sum(e).alias(f"_cs_{out}") for out, e in sums.items()],
        *[F.max(F.when(cond, F.col(f"_ls_{name}"))).alias(f"_cm_{out}") for out, (name, cond) in marked.items()],
    )
    before = _across(keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        CHUNK,
        *[f"_cm_{out}" for out in marked],
        *[F.coalesce(F.sum(f"_cs_{out}").over(before), F.lit(0)).alias(f"_off_{out}") for out in sums],
    )
    carried = offsets.select(
        CHUNK,
        *[f"_off_{out}" for out in sums],
        *[F.max(F.col(f"_cm_{out}") + F.col(f"_off_{name}")).over(before).alias(f"_cmax_{out}")
          for out, (name, _) in marked.items()],
    )
    joined = local.join(carried, CHUNK)
    return joined.select(
        *df.columns,
        *[(F.col(f"_ls_{out}") + F.col(f"_off_{out}")).alias(out) for out in sums],
        *[F.greatest(F.col(f"_lm_{out}") + F.col(f"_off_{name}"), F.col(f"_cmax_{out}")).alias(out)
          for out, (name, _) in marked.items()],
    )
