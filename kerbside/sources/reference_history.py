"""Every version of the network's records, with the time each one held.

A record is valid from the load that first held it until a download of its dataset that no
longer does.  An altered stop or service thus has one row per version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.reference import downloaded_datasets, normalized_json, read_dataset_pages
from kerbside.sources.versions import DAY, DatedTables

HISTORY = "reference_history"
RECORD = ["dataset", "record"]


def _canonical(table: DataFrame, text: str) -> DataFrame:
    return table.withColumn("record", F.coalesce(normalized_json(text), F.col(text)))


def history_of_stored(stored: DataFrame) -> DataFrame:
    """The history that a stored copy alone tells: all its distinct records, still valid."""
    return _canonical(stored, "payload").groupBy(*RECORD).agg(F.min("loaded_at").alias("valid_from")).withColumn(
        "valid_to", F.lit(None).cast("timestamp"))


def extend_history(history: DataFrame, pages: DataFrame) -> DataFrame:
    """``history`` after a download: records gone from it end, new ones begin, all at its latest fetch.

    A dataset downloaded empty ends all its records; one that wasn't downloaded keeps them.  A
    record that comes back gets a new row.  The same download again changes nothing.
    """
    instant = pages.agg(F.max("fetched_at").alias("instant"))
    fresh = _canonical(read_dataset_pages(pages), "record").select(*RECORD).distinct().withColumn("listed", F.lit(True))
    down = downloaded_datasets(pages).withColumn("downloaded", F.lit(True))
    valid = history.where("valid_to is null").join(down, "dataset", "left").join(fresh, RECORD, "full_outer").join(F.broadcast(instant))  # one row
    ends = F.when(F.col("valid_from").isNotNull() & F.col("downloaded") & F.col("listed").isNull(), F.col("instant"))
    return history.where("valid_to is not null").select(*RECORD, "valid_from", "valid_to").union(
        valid.select(*RECORD, F.coalesce("valid_from", "instant"), ends))


def keep_reference_history(spark: SparkSession, stored: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """Bring the history table under ``folder`` up to date with a download, and return it.

    A table that doesn't exist yet starts from the stored copy.  Readers see the table before
    the change or after it; downloads must come in the order they were fetched.
    """
    tables = DatedTables(spark, folder)
    version = tables.current()
    history = version.read(HISTORY) if version.days(HISTORY) else history_of_stored(stored)
    # one part per dataset takes the place of the part before
    version.replace(HISTORY, extend_history(history, pages).withColumn(DAY, F.col("dataset")), version.days(HISTORY))
    version.commit()
    return tables.current().read(HISTORY)
