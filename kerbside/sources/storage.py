"""Where jobs keep their written tables and checkpoints.

Written tables and reliable checkpoints go under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local temporary
folder, so a lost executor cannot take finished work with it.  Each run writes
to a fresh sub-folder, so a job never overwrites a path its own plan reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (the active checkpoint folder if set)."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    active = sc.getCheckpointDir()
    if active:
        return active.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set: point it at a folder every executor can reach "
        "(for example an object-store or HDFS path) before running jobs that write tables."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/kerbside/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a complete table version; Spark's committer marks it with ``_SUCCESS``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def _planned_ahead(spark: SparkSession) -> Iterator[None]:
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpointed_in_place(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, for rows that are already partitioned as later steps need them.

    Spark only remembers how checkpointed rows are partitioned and sorted if it planned them
    ahead; after an adaptive run it would shuffle them again.
    """
    with _planned_ahead(df.sparkSession):
        return checkpointed(df)
