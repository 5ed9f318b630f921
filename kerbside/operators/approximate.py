"""Approximate summaries for logs too large to sort per group.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose
answer is a value present in the group with rank error at most n / accuracy;
distinct counts use HyperLogLog++ (``approx_count_distinct``).  Both merge
map-side partial sketches, so a hot group costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import local_date
from kerbside.settings import DEFAULT_SETTINGS, Settings

# Rank error bound of the quantile sketch is n / ACCURACY (here 0.1% of the group).
ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _quantiles(c: str, ps: list[float]) -> F.Column:
    return F.percentile_approx(F.col(c).cast("double"), ps, ACCURACY)


def approx_eta_error_quantiles(predictions: DataFrame) -> DataFrame:
    """Per horizon: exact scored count and approximate p10, median and p90 error."""
    q = _quantiles("error_minutes", [0.1, 0.5, 0.9])
    return (
        predictions.where(F.col("error_minutes").isNotNull())
        .groupBy("horizon")
        .agg(F.count(F.lit(1)).alias("n_scored"), q.alias("_q"))
        .select(
            "horizon", "n_scored",
            F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p90"),
        )
    )


def approx_headway_quantiles(schedule_rows: DataFrame) -> DataFrame:
    """Per service and period over all stops: headway count and approximate median and p90."""
    q = _quantiles("headway_minutes", [0.5, 0.9])
    return (
        schedule_rows.groupBy("service_no", "period")
        .agg(F.count(F.lit(1)).alias("n_headways"), q.alias("_q"))
        .select(
            "service_no", "period", "n_headways",
            F.col("_q")[0].alias("median_headway"), F.col("_q")[1].alias("p90_headway"),
        )
    )


def approx_daily_calls(observations: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate distinct calls seen per stop and local day (a call spanning midnight counts twice)."""
    return observations.groupBy("bus_stop_code", local_date("polled_at", settings).alias("local_date")).agg(
        F.approx_count_distinct("call_id", DISTINCT_RSD).alias("n_calls")
    )
