"""Continuous ingestion with Structured Streaming.

Landed poll responses are read as a file stream with a declared schema.  Each
micro-batch is validated (rejects go to a quarantine table), its new keys are
appended to the snapshot log, the appended snapshots are staged, and the
tracked calls are refreshed for the keys the batch touched.  Every write of a
micro-batch goes to that batch's own partition, so when Spark replays a batch
after a failure it replaces its own output instead of adding to it; the
stored-row-wins append means no key is ever written twice.  The call state is
partitioned by date and each batch rewrites only the dates from its earliest
restart point on; replaying a batch recomputes the same state.
Progress lives in the stream's checkpoint folder, so a restarted job resumes
where it stopped.  There is no watermark: a response landing hours late is
still appended when its key is new.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.schemas import POLL_LANDING
from kerbside.operators import staging
from kerbside.plans import incremental
from kerbside.settings import DEFAULT_SETTINGS, Settings
from kerbside.sources.landing import SnapshotLog, classify_responses


def _write_batch_partition(df: DataFrame, path: str, batch: str) -> None:
    (
        df.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


class SnapshotStream:
    """Stream landed responses into the snapshot log, and optionally staged rows and call outcomes.

    ``landing`` is a folder of landed-response Parquet files (polled_at, bus_stop_code,
    http_status, body, landed_at); ``root`` is a shared folder holding the log's
    appended batches, the quarantine, the staged rows and the call state.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        base_log: str | None,
        root: str,
        stage: bool = False,
        track_calls: bool = False,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")
        self.log = SnapshotLog(spark, base_log, f"{self.root}/snapshot_deltas")
        self.quarantine = f"{self.root}/quarantine"
        self.staged = f"{self.root}/staged_arrivals"
        self.state_root = f"{self.root}/call_state"
        self.checkpoint = f"{self.root}/checkpoint"
        self.stage = stage
        self.track_calls = track_calls
        self.settings = settings

    def _holds(self, path: str, condition: str = "true") -> bool:
        """Whether a table is there with matching rows.  Any failure but a missing table is raised."""
        try:
            return not self.spark.read.parquet(path).where(condition).isEmpty()
        except AnalysisException as missing:
            if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False

    def prepare(self) -> None:
        """Stage and track the base log once, before the first micro-batch."""
        if self.stage and not self._holds(self.staged, "batch = 'base'"):
            _write_batch_partition(staging.flatten_arrivals(self.log.read()), self.staged, "base")
        if self.track_calls and not self._holds(f"{self.state_root}/calls"):
            incremental.write_partitioned_state(incremental.full_state(self.log.read(), self.settings), self.state_root)

    def process_batch(self, landed: DataFrame, batch_id: int) -> None:
        batch = f"stream-{batch_id:012d}"
        classified = classify_responses(landed).persist()
        _write_batch_partition(
            classified.where(F.col("reason").isNotNull()).select(
                "polled_at", "bus_stop_code", "http_status", "reason", "landed_at"
            ),
            self.quarantine,
            batch,
        )
        valid = classified.where(F.col("reason").isNull()).select(
            "polled_at", "bus_stop_code", F.col("body").alias("payload"), "landed_at"
        )
        appended = self.log.append(valid, batch)
        if self.stage:
            _write_batch_partition(staging.flatten_arrivals(appended), self.staged, batch)
        if self.track_calls:
            incremental.refresh_in_place(self.spark, self.state_root, appended, self.log, self.settings)
        classified.unpersist()

    def start(self, available_now: bool = True, batch_bytes: int = 1 << 30) -> StreamingQuery:
        """Start the stream.  A micro-batch takes whole files of up to ``batch_bytes``.

        Every micro-batch refreshes recent calls, so many small landed files share one.
        """
        self.prepare()
        reader = self.spark.readStream.schema(POLL_LANDING).option("maxBytesPerTrigger", batch_bytes)
        stream = reader.parquet(self.landing)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
        return writer.start()

    def run_available(self) -> None:
        """Process everything landed so far, then stop (a scheduled catch-up run)."""
        query = self.start(available_now=True)
        query.awaitTermination()

    # results
    def snapshots(self) -> DataFrame:
        return self.log.read()

    def staged_arrivals(self) -> DataFrame:
        return self.spark.read.parquet(self.staged).drop("batch")

    def calls(self) -> DataFrame:
        return incremental.read_partitioned_state(self.spark, self.state_root).calls

    def rejected(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine).drop("batch")
