"""Ingestion jobs: poll responses into the snapshot log, and reference downloads
into a new version of the reference table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.sources import landing as L
from kerbside.sources import reference as R
from kerbside.sources.storage import checkpointed


@dataclass
class IngestResult:
    report: DataFrame
    appended: DataFrame
    quarantine_path: str


def ingest_poll_runs(
    spark: SparkSession,
    landed: DataFrame,
    log: L.SnapshotLog,
    quarantine_path: str,
    batch_id: str,
) -> IngestResult:
    """Validate landed responses, quarantine the bad ones, append new keys, report per run.

    The per-key classification (valid response or not, key stored before or not) is
    written alongside the quarantine before the append, so the run report reflects
    the log as it was before this run even though the append has happened.
    """
    classified = L.classify_responses(landed)
    L.write_quarantine(
        classified.where(F.col("reason").isNotNull()).select(
            "polled_at", "bus_stop_code", "http_status", "reason", "landed_at"
        ),
        quarantine_path,
        batch_id,
    )
    valid = classified.where(F.col("reason").isNull()).select(
        "polled_at", "bus_stop_code", F.col("body").alias("payload"), "landed_at"
    )
    per_key = classified.groupBy("polled_at", "bus_stop_code").agg(
        F.bool_or(F.col("reason").isNull()).alias("has_valid")
    )
    stored_before = log.read(exclude_batch=batch_id)
    key_state = per_key.join(
        stored_before.select("polled_at", "bus_stop_code").withColumn("was_stored", F.lit(True)),
        ["polled_at", "bus_stop_code"],
        "left",
    )
    state_path = f"{quarantine_path}_keys"
    key_state.write.mode("overwrite").parquet(state_path)
    appended = log.append(valid, batch_id)
    state = spark.read.parquet(state_path)
    stored = F.coalesce(F.col("was_stored"), F.lit(False))
    report = state.groupBy("polled_at").agg(
        F.count(F.lit(1)).alias("n_attempted"),
        F.count_if(F.col("has_valid") & ~stored).alias("n_loaded"),
        F.count_if(F.col("has_valid") & stored).alias("n_already_stored"),
        F.count_if(~F.col("has_valid")).alias("n_rejected"),
    )
    return IngestResult(report, appended, quarantine_path)


def ingest_landed_files(
    spark: SparkSession, folder: str, listing: DataFrame, log: L.SnapshotLog, quarantine_path: str, batch_id: str
) -> DataFrame:
    """Load landed response files into the log; the outcome of every file.

    ``listing`` has a row per file: ``file_name`` (unique under ``folder``), ``polled_at``,
    ``bus_stop_code`` and ``landed_at``.  A file is ``rejected`` when it isn't a response with a
    list of services, and then kept in the quarantine table with the reason; ``already_stored``
    when the log has its stop and poll; else ``loaded``, the earliest landed one of its stop and
    poll, or a ``repeat`` of that.  Running it again, as a batch of another name, loads nothing.
    """
    bodies = L.file_bodies(spark, folder).drop("changed_at")
    files = listing.join(bodies, "file_name", "left").withColumns({"body": F.coalesce("body", F.lit("")), "http_status": F.lit(200)})
    files = checkpointed(L.classify_responses(files))
    valid = files.where("reason is null")
    fresh = L.new_keys(valid, log.read()).select("file_name", F.row_number().over(
        Window.partitionBy(*L.SNAPSHOT_KEY).orderBy("landed_at", "body", "file_name")).alias("place"))
    outcome = (F.when(F.col("reason").isNotNull(), "rejected").when(F.col("place").isNull(), "already_stored")
               .when(F.col("place") == 1, "loaded").otherwise("repeat"))
    # decided before the log changes
    told = checkpointed(files.join(fresh, "file_name", "left").withColumn("outcome", outcome))
    L.write_quarantine(told.where("outcome = 'rejected'").select("polled_at", "bus_stop_code", "reason", "landed_at", "file_name", "body"), quarantine_path, batch_id)
    log.append(told.where("outcome = 'loaded'").select("polled_at", "bus_stop_code", F.col("body").alias("payload"), "landed_at"), batch_id)
    return told.select("polled_at", "bus_stop_code", "landed_at", "outcome")


@dataclass
class ReferenceLoad:
    summary: DataFrame
    version_path: str


def load_reference_datasets(
    spark: SparkSession, stored: DataFrame, pages: DataFrame, table: R.ReferenceTable
) -> ReferenceLoad:
    """Landed pages to records to a replaced reference table, written as one new version."""
    replaced = R.replace_reference(stored, pages)
    path = table.write_version(replaced)
    written = table.read_current()
    return ReferenceLoad(R.reference_summary(written, pages), path)
