"""Network reference datasets: landed download pages, versioned replacement, and change reports.

A dataset download lands as pages of up to 500 records (``{"value": [...]}``),
ending with an empty page.  The stored reference table keeps one JSON record per
row tagged by dataset.  Replacing datasets writes a complete new version of the
table into its own folder and then records it in a commit folder; readers take
the newest committed version, so they see either the old or the new version,
never a mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.schemas import DATASET_PAGE, REFERENCE_RECORDS

# Record fields that identify a record when comparing two downloads.
RECORD_KEYS = {
    "BusStops": ["BusStopCode"],
    "BusServices": ["ServiceNo", "Direction"],
    "BusRoutes": ["ServiceNo", "Direction", "StopSequence"],
}


def read_dataset_pages(pages: DataFrame) -> DataFrame:
    """One row per record of the landed pages: dataset, page_skip, position, record.

    A page landed twice counts once (the latest fetch wins); records repeated on
    two different pages are both kept.
    """
    latest = pages.groupBy("dataset", "page_skip").agg(
        F.max_by("body", F.struct("fetched_at", "body")).alias("body"),
        F.max("fetched_at").alias("fetched_at"),
    )
    return latest.select(
        "dataset", "page_skip",
        F.posexplode(F.from_json("body", DATASET_PAGE)["value"]).alias("position", "record"),
    ).select("dataset", "page_skip", F.col("position").cast("int").alias("position"), "record")


def downloaded_datasets(pages: DataFrame) -> DataFrame:
    """Datasets with any landed page, even only an empty one."""
    return pages.select("dataset").distinct()


def replace_reference(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """The reference table after swapping in every downloaded dataset whole.

    Datasets without a landed page keep their stored rows unchanged; downloaded
    ones are replaced by their page records, stamped with the latest fetch time of
    the download.  A dataset downloaded empty ends with no rows.
    """
    loaded_at = pages.select(F.max("fetched_at")).scalar()
    kept = stored.join(downloaded_datasets(pages), "dataset", "left_anti")
    fresh = read_dataset_pages(pages).select(
        "dataset", loaded_at.alias("loaded_at"), F.col("record").alias("payload")
    )
    return kept.select("dataset", "loaded_at", "payload").unionByName(fresh)


def reference_summary(table: DataFrame, pages: DataFrame) -> DataFrame:
    """Per dataset of the written table or the download: replaced flag, record count, load time."""
    counts = table.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_records"), F.max("loaded_at").alias("loaded_at")
    )
    down = downloaded_datasets(pages).withColumn("replaced", F.lit(True))
    return counts.join(down, "dataset", "full_outer").select(
        "dataset",
        F.coalesce("replaced", F.lit(False)).alias("replaced"),
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        "loaded_at",
    )


def normalized_json(record: str | Column) -> Column:
    """A record as canonical text: spacing and key order are ignored, types count."""
    r = F.col(record) if isinstance(record, str) else record
    return F.to_json(F.try_parse_json(r))


def _record_key(dataset: str, record: Column) -> Column:
    fields = RECORD_KEYS[dataset]
    return F.concat_ws("|", *[F.get_json_object(record, f"$.{f}") for f in fields])


def reference_changes(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Keys added, removed or changed by the download, per downloaded dataset."""
    down = downloaded_datasets(pages)
    new = read_dataset_pages(pages).select("dataset", F.col("record").alias("payload"))
    old = stored.join(down, "dataset", "left_semi").select("dataset", "payload")

    def keyed(df: DataFrame, side: str) -> DataFrame:
        key = F.coalesce(*[F.when(F.col("dataset") == F.lit(d), _record_key(d, F.col("payload"))) for d in RECORD_KEYS])
        return (
            df.select("dataset", key.alias("record_key"), normalized_json("payload").alias("v"))
            .where(F.col("record_key").isNotNull())
            .groupBy("dataset", "record_key")
            .agg(F.array_sort(F.collect_set("v")).alias(side))
        )

    both = keyed(old, "old").join(keyed(new, "new"), ["dataset", "record_key"], "full_outer")
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.col("old") != F.col("new"), F.lit("changed"))
    )
    return both.select("dataset", "record_key", change.alias("change")).where(F.col("change").isNotNull())


class ReferenceTable:
    """A reference table stored as complete versions, one folder each.

    A version becomes current when its row lands in the table's ``commits`` folder,
    which happens only after the version's own write job has committed; a failed
    write therefore never becomes visible, and readers see one whole version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = f"{self.root}/commits"

    def new_version_path(self) -> str:
        return f"{self.root}/versions/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write_version(self, table: DataFrame) -> str:
        """Write a complete version, then commit it."""
        path = self.new_version_path()
        table.select("dataset", "loaded_at", "payload").write.mode("errorifexists").partitionBy("dataset").parquet(path)
        self.spark.createDataFrame([(path,)], "version string").write.mode("append").json(self.commits)
        return path

    def current_path(self) -> str | None:
        try:
            commits = self.spark.read.schema("version string").json(self.commits)
            return commits.agg(F.max("version")).collect()[0][0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read_current(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], REFERENCE_RECORDS)
        return self.spark.read.schema(REFERENCE_RECORDS).parquet(path).select("dataset", "loaded_at", "payload")
