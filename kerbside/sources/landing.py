"""Landed poll responses: validation, quarantine and the append-only snapshot log.

A landed response is valid when its status is 200 and its body is a JSON object
holding a ``Services`` array (an empty array counts).  Valid responses become
snapshot rows; the others are set aside with a reason, so one bad stop never
stops a run.

The snapshot log is a base table plus appended batches.  Each append writes one new
batch partition, keyed by a batch id, and re-running a batch id overwrites only that
batch's own partition.  A key already stored always wins, so replaying a landing adds
nothing.  Compaction gathers the batches by date.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.columns import wall_clock
from kerbside.functions.schemas import BUS_SNAPSHOTS, SERVICES_PROBE
from kerbside.sources.versions import DAY, DatedTables

SNAPSHOT_KEY = ["bus_stop_code", "polled_at"]
SNAPSHOT_COLUMNS = ["polled_at", "bus_stop_code", "payload"]


def file_bodies(spark: SparkSession, path: str) -> DataFrame:
    """``file_name``, ``body`` and ``changed_at`` of every file under a folder.  Empty files give no row.

    Files are read as bytes: Spark's text reader drops line ends, and a body is stored as it came.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("content").cast("string").alias("body"), F.col("modificationTime").alias("changed_at"))


def read_landed_files(spark: SparkSession, path: str, polled_at, status: int = 200) -> DataFrame:
    """Landed per-stop response files of one poll run as landing rows.

    A poller leaves one file per stop, named ``<stop code>.json``, for each run; every
    row of the run shares the run's ``polled_at``.  Files are read whole, the stop code
    comes from the file name, and ``landed_at`` is the file's modification time.  The
    rows then go through the same validation as any landed response.
    """
    return file_bodies(spark, path).select(
        F.lit(polled_at).cast("timestamp").alias("polled_at"),
        F.regexp_extract("file_name", r"^(.*)\.json$", 1).alias("bus_stop_code"),
        F.lit(status).cast("int").alias("http_status"),
        "body",
        F.col("changed_at").alias("landed_at"),
    )


def is_json_object(body: str | Column) -> Column:
    b = F.col(body) if isinstance(body, str) else body
    # As the only element of an array it must stay one: text behind it, a second object or
    # single quotes would otherwise pass.
    alone = F.from_json(F.concat(F.lit("["), b, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    # As the only field of an object it must stay one too, or a bracket of its own could close the array early.
    field = F.from_json(F.concat(F.lit('{"x":'), b, F.lit("}")), "x string", {"allowSingleQuotes": "false"})["x"]
    return F.json_object_keys(b).isNotNull() & (F.size(alone) == 1) & field.isNotNull()


def has_services_array(body: str | Column) -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, SERVICES_PROBE)["Services"].isNotNull()


def rejection_reason() -> Column:
    """The first failed rule of a landed row, or NULL for a valid response."""
    status, body = F.col("http_status"), F.col("body")
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != F.lit(200), F.lit("http_error"))
        .when(body.isNull() | ~F.coalesce(is_json_object(body), F.lit(False)), F.lit("not_json"))
        .when(~F.coalesce(has_services_array(body), F.lit(False)), F.lit("no_services"))
    )


def response_is_valid() -> Column:
    return rejection_reason().isNull()


def classify_responses(landing: DataFrame) -> DataFrame:
    """Landing rows with their rejection reason (NULL when valid), computed once."""
    return landing.withColumn("reason", rejection_reason())


def read_poll_responses(landing: DataFrame) -> DataFrame:
    """Valid landed responses as snapshot rows; repeated landings of one key are all kept."""
    return classify_responses(landing).where(F.col("reason").isNull()).select(
        "polled_at", "bus_stop_code", F.col("body").alias("payload"), "landed_at"
    )


def rejected_responses(landing: DataFrame) -> DataFrame:
    """Landed responses set aside by validation, with the first reason that applies."""
    return classify_responses(landing).where(F.col("reason").isNotNull()).select(
        "polled_at", "bus_stop_code", "http_status", "reason", "landed_at"
    )


def first_landed(responses: DataFrame) -> DataFrame:
    """One row per key: the earliest landed valid response, ties by the smaller body."""
    return responses.groupBy(*SNAPSHOT_KEY).agg(
        F.min_by("payload", F.struct("landed_at", "payload")).alias("payload")
    ).select(*SNAPSHOT_COLUMNS)


def new_keys(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose (stop, poll) key is not stored yet.

    The stored side is first narrowed to the batch's poll-time range, which the
    scan prunes by Parquet statistics (and by ``poll_date`` partitions in the
    appended batches), so the anti-join never reads the whole log.
    """
    # two timestamps come back to the driver, so the range reaches the scan as literal filters
    lo, hi = batch.agg(F.min("polled_at"), F.max("polled_at")).first()
    if lo is None:
        return batch.limit(0)
    window = (F.col("polled_at") >= F.lit(lo)) & (F.col("polled_at") <= F.lit(hi))
    near = stored.where(window).select(*SNAPSHOT_KEY)
    return batch.join(near, SNAPSHOT_KEY, "left_anti")


class SnapshotLog:
    """A snapshot log: a base table plus appended batches, gathered by date now and then.

    ``base`` is a Parquet table of (polled_at, bus_stop_code, payload); ``deltas`` is a folder
    this log owns, partitioned by ``batch`` and ``poll_date``.  Once compacted, the log no
    longer reads ``base``: its rows lie beside ``deltas``, split by date, and later batches go
    to a new folder of their own.
    """

    def __init__(self, spark: SparkSession, base: str | None, deltas: str):
        self.spark = spark
        self.base = base
        self.first_deltas = deltas
        self.by_date = DatedTables(spark, f"{deltas}-by-date")
        self._ensure_deltas(self.deltas)

    @property
    def deltas(self) -> str:
        """The folder for batches since the last compaction."""
        return self._deltas_of(self.by_date.current().number)

    def _deltas_of(self, compactions: int) -> str:
        return f"{self.first_deltas}-{compactions}" if compactions else self.first_deltas

    def _ensure_deltas(self, folder: str) -> None:
        empty = self.spark.createDataFrame([], BUS_SNAPSHOTS).select(
            *SNAPSHOT_COLUMNS, F.lit("").alias("batch"), F.lit(None).cast("date").alias("poll_date")
        )
        try:
            self.spark.read.parquet(folder).limit(0).collect()
        except AnalysisException as missing:
            if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            empty.write.mode("append").partitionBy("batch", "poll_date").parquet(folder)

    def _delta_rows(self, folder: str | None = None) -> DataFrame:
        return self.spark.read.schema(
            "polled_at timestamp, bus_stop_code string, payload string, batch string, poll_date date"
        ).parquet(folder or self.deltas)

    def read(self, exclude_batch: str | None = None, since=None) -> DataFrame:
        """Every stored row (base and appended batches), optionally only polls at or after ``since``.

        ``since`` prunes the appended batches and the dates of a compacted log by folder, and
        the base table by Parquet statistics.
        """
        version = self.by_date.current()  # read once, so that rows and batches belong together
        d = self._delta_rows(self._deltas_of(version.number))
        if exclude_batch is not None:
            d = d.where(F.col("batch") != F.lit(exclude_batch))
        days = None
        if since is not None:
            bound = F.lit(since).cast("timestamp")
            day = F.to_date(wall_clock(bound, 0))
            d = d.where((F.col("poll_date") >= day) & (F.col("polled_at") >= bound))
            if version.number:
                first = self.spark.range(1).select(day.cast("string")).first()[0]
                days = {x for x in version.days("snapshots") if x >= first}
        if version.number:
            base = version.read("snapshots", days)
        else:
            base = self.spark.read.schema(BUS_SNAPSHOTS).parquet(self.base) if self.base else None
        rows = d.select(*SNAPSHOT_COLUMNS)
        if base is not None:
            base = base.where(F.col("polled_at") >= bound) if since is not None else base
            rows = base.select(*SNAPSHOT_COLUMNS).unionByName(rows)
        return rows

    def compact(self) -> set[str]:
        """Gather the rows of every date with new batches, and return those dates.

        Readers see the old files until the new ones are complete.  A log without new batches
        stays as it is.  No batch may be appended meanwhile.
        """
        version = self.by_date.current()
        dated = self.read().withColumn(DAY, F.to_date(wall_clock("polled_at", 0)))
        changed = dated if not version.number else self._delta_rows().select(F.col("poll_date").alias(DAY))
        days = {str(day) for (day,) in changed.select(DAY).distinct().collect()}
        if days:
            # neighbouring polls share files, as many as their size asks for, whatever the date
            rows = dated.where(F.col(DAY).cast("string").isin(days)).repartitionByRange("polled_at", "bus_stop_code")
            version.replace("snapshots", rows.sortWithinPartitions("polled_at", "bus_stop_code"), days)
            self._ensure_deltas(self._deltas_of(version.number + 1))
            version.commit()
        return days

    def batch(self, batch_id: str) -> DataFrame:
        return self._delta_rows().where(F.col("batch") == F.lit(batch_id)).select(*SNAPSHOT_COLUMNS)

    def append(self, responses: DataFrame, batch_id: str) -> DataFrame:
        """Append the new keys of valid ``responses`` (polled_at, bus_stop_code, payload, landed_at).

        Re-running the same ``batch_id`` replaces only that batch's partition, so a
        retried micro-batch never duplicates rows.  Returns the appended rows.
        """
        candidates = first_landed(responses)
        earliest = candidates.select(F.min("polled_at")).first()[0]
        fresh = new_keys(candidates, self.read(exclude_batch=batch_id, since=earliest))
        (
            fresh.select(
                *SNAPSHOT_COLUMNS,
                F.lit(batch_id).alias("batch"),
                F.to_date(wall_clock("polled_at", 0)).alias("poll_date"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "poll_date")
            .parquet(self.deltas)
        )
        return self.batch(batch_id)


def log_dates(snapshots: DataFrame) -> DataFrame:
    """What a log holds per UTC date: snapshots, poll runs, stops and characters of payload."""
    return snapshots.groupBy(F.to_date(wall_clock("polled_at", 0)).alias("log_date")).agg(
        F.count("*").alias("n_snapshots"), F.countDistinct("polled_at").alias("n_runs"), F.countDistinct("bus_stop_code").alias("n_stops"),
        F.sum(F.length("payload")).alias("payload_chars"))


def write_quarantine(rejected: DataFrame, path: str, batch_id: str) -> None:
    """Keep rejected responses, with their reason, in a table of their own.

    A repeated ``batch_id`` replaces what the same batch left there before.
    """
    rows = rejected.withColumn("batch", F.lit(batch_id))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)
