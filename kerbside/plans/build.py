"""The transform job: rebuild every derived table from the log and reference data.

Each relation is written in full to its own folder under the output root and
read back for the relations downstream of it, so every stage reads compact
Parquet instead of recomputing its inputs, and a lost executor costs at most
the stage it was running.  After the tables, the quality checks run over the
written relations and their report is written too; a failed check never stops
the tables from being written.
"""

from __future__ import annotations

import logging

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.columns import wall_clock
from kerbside.operators import network, quality, reliability, staging, tracking
from kerbside.plans.chain import ReliabilityChain
from kerbside.settings import DEFAULT_SETTINGS, Settings

# Partition column of the large facts: the UTC date of their poll (or arrival) time.
DATE_PARTITION = "poll_date"

BUILD_ORDER = [
    "flatten_arrivals", "stage_stops", "stage_routes", "stage_services", "pivot_polls",
    "track_observations", "bus_calls", "score_predictions", "headways_vs_schedule",
    "dim_stops", "dim_routes", "journey_legs",
]

@dataclass
class BuildResult:
    row_counts: DataFrame
    quality: DataFrame
    failed: bool
    paths: dict[str, str]


log = logging.getLogger(__name__)


class TableWriter:
    def __init__(self, spark: SparkSession, out_root: str):
        self.spark = spark
        self.out_root = out_root.rstrip("/")
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, by_date: str | None = None) -> DataFrame:
        """Write ``df`` in full; large facts are partitioned by the UTC date of ``by_date``."""
        path = f"{self.out_root}/{name}"
        writer = df.write.mode("overwrite")
        if by_date:
            df = df.withColumn(DATE_PARTITION, F.to_date(wall_clock(by_date, 0)))
            writer = df.write.mode("overwrite").partitionBy(DATE_PARTITION)
        writer.parquet(path)
        self.paths[name] = path
        back = read_built(self.spark, path)
        back.createOrReplaceTempView(name)
        return back


def read_built(spark: SparkSession, path: str) -> DataFrame:
    """A relation written by the build, without its date partition column."""
    df = spark.read.parquet(path)
    return df.drop(DATE_PARTITION) if DATE_PARTITION in df.columns else df


def build_reliability_tables(
    spark: SparkSession,
    snapshots: DataFrame,
    reference: DataFrame,
    journeys: DataFrame,
    out_root: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> BuildResult:
    """Write all derived relations and the quality report under ``out_root``."""
    w = TableWriter(spark, out_root)
    t: dict[str, DataFrame] = {}
    t["flatten_arrivals"] = w.write("flatten_arrivals", staging.flatten_arrivals(snapshots), by_date="polled_at")
    t["stage_stops"] = w.write("stage_stops", staging.stage_stops(reference))
    t["stage_routes"] = w.write("stage_routes", staging.stage_routes(reference))
    t["stage_services"] = w.write("stage_services", staging.stage_services(reference))

    chain = ReliabilityChain(snapshots, reference, journeys, settings)
    chain.__dict__["tracking_arrivals"] = t["flatten_arrivals"].select(*staging.TRACKING_COLUMNS)
    t["pivot_polls"] = w.write("pivot_polls", chain.polls.select(*tracking.POLL_COLUMNS))
    sessions = tracking.sessionize_polls(tracking.align_polls(t["pivot_polls"]), settings)
    t["track_observations"] = w.write(
        "track_observations", tracking.track_observations(sessions), by_date="polled_at"
    )
    t["bus_calls"] = w.write("bus_calls", reliability.bus_calls(t["track_observations"], settings))
    t["score_predictions"] = w.write(
        "score_predictions", reliability.score_predictions(t["track_observations"], settings), by_date="polled_at"
    )
    directions = reliability.stop_directions(t["stage_routes"])
    t["headways_vs_schedule"] = w.write(
        "headways_vs_schedule",
        reliability.headways_vs_schedule(
            reliability.headways(t["bus_calls"], settings), directions, t["stage_services"], settings
        ),
    )
    t["dim_stops"] = w.write(
        "dim_stops",
        network.dim_stops(t["stage_stops"], t["stage_routes"], t["flatten_arrivals"], snapshots, settings),
    )
    t["dim_routes"] = w.write("dim_routes", network.dim_routes(t["stage_routes"], t["stage_stops"], t["stage_services"]))
    t["journey_legs"] = w.write("journey_legs", network.journey_legs(journeys, t["dim_routes"]))

    report = w.write("quality_report", quality.quality_report(t))
    failed = report.where(F.col("status") == F.lit("error")).limit(1).count() > 0
    if failed:
        log.error("The quality report under %s has failed checks", w.paths["quality_report"])

    counts = None
    for name in BUILD_ORDER:
        part = read_built(spark, w.paths[name]).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("relation"), "n_rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return BuildResult(counts, report, failed, dict(w.paths))
