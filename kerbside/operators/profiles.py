"""Reliability profiles: per service, stop, hour and call summaries of the facts.

Each profile aggregates first and joins only the aggregated (small) sides, so
the wide fact tables are scanned once per profile and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import local_date, local_hour, micros_between, tenths_of_minute
from kerbside.operators.reliability import exact_percentile
from kerbside.settings import DEFAULT_SETTINGS, Settings

CALL_KEY = ["bus_stop_code", "service_no", "session_no", "bus_index"]


def _share(cond: F.Column, among: F.Column | None = None) -> F.Column:
    """Share of rows where ``cond`` holds, among rows where ``among`` holds (NULL when none)."""
    value = F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))
    if among is not None:
        value = F.when(among, value)
    return F.avg(value)


def _above_schedule() -> F.Column:
    return _share(
        F.col("headway_minutes") > F.col("scheduled_max_minutes"),
        F.col("scheduled_max_minutes").isNotNull(),
    )


def service_daily_reliability(
    calls: DataFrame, schedule_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per service and local day: calls by outcome, ghost share, median headway, share above schedule."""
    o = F.col("outcome")
    daily = calls.groupBy("service_no", local_date("first_seen_at", settings).alias("local_date")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(o == F.lit("arrived")).alias("n_arrived"),
        F.count_if(o == F.lit("vanished")).alias("n_vanished"),
        F.count_if(o == F.lit("unknown")).alias("n_unknown"),
    )
    gaps = schedule_rows.groupBy("service_no", local_date("arrived_at", settings).alias("local_date")).agg(
        exact_percentile("headway_minutes", 0.5).alias("median_headway"),
        _above_schedule().alias("share_above"),
    )
    return daily.join(gaps, ["service_no", "local_date"], "left").select(
        "service_no", "local_date", "n_calls", "n_arrived", "n_vanished", "n_unknown",
        (F.col("n_vanished") / F.col("n_calls")).alias("ghost_share"),
        "median_headway", "share_above",
    )


def stop_reliability_scorecard(
    calls: DataFrame, predictions: DataFrame, schedule_rows: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """One line per stop with calls: outcomes, median error, headways against schedule, GPS share."""
    o = F.col("outcome")
    outcomes = calls.groupBy("bus_stop_code").agg(
        F.count(F.lit(1)).alias("n_calls"),
        _share(o == F.lit("arrived")).alias("arrived_share"),
        _share(o == F.lit("vanished")).alias("vanished_share"),
    )
    errors = predictions.where(F.col("error_minutes").isNotNull()).groupBy("bus_stop_code").agg(
        exact_percentile("error_minutes", 0.5).alias("median_error_minutes")
    )
    gaps = schedule_rows.groupBy("bus_stop_code").agg(
        F.count(F.lit(1)).alias("n_headways"), _above_schedule().alias("share_above")
    )
    gps = arrivals.groupBy("bus_stop_code").agg(_share(F.col("is_monitored")).alias("gps_share"))
    return (
        outcomes.join(errors, "bus_stop_code", "left")
        .join(gaps, "bus_stop_code", "left")
        .join(gps, "bus_stop_code", "left")
        .select(
            "bus_stop_code", "n_calls", "arrived_share", "vanished_share", "median_error_minutes",
            F.coalesce("n_headways", F.lit(0)).cast("long").alias("n_headways"), "share_above", "gps_share",
        )
    )


def ghost_bus_hotspots(calls: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Ghost share per stop and local hour of the last sighting, over resolved calls."""
    resolved = calls.where(F.col("outcome").isin("arrived", "vanished"))
    return resolved.groupBy("bus_stop_code", local_hour("last_seen_at", settings).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("n_resolved"),
        F.count_if(F.col("outcome") == F.lit("vanished")).alias("n_vanished"),
    ).select(
        "bus_stop_code", "local_hour", "n_resolved", "n_vanished",
        (F.col("n_vanished") / F.col("n_resolved")).alias("vanished_share"),
    )


def crowding_profile(arrivals: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How full approaching buses are, by service, local hour and load code (NULL its own group)."""
    counts = arrivals.groupBy(
        "service_no", local_hour("polled_at", settings).alias("local_hour"), "crowd_level"
    ).agg(F.count(F.lit(1)).alias("n_predictions"))
    w = Window.partitionBy("service_no", "local_hour")
    return counts.select(
        "service_no", "local_hour", "crowd_level", "n_predictions",
        (F.col("n_predictions") / F.sum("n_predictions").over(w)).alias("share"),
    )


def fleet_profile(arrivals: DataFrame) -> DataFrame:
    """Vehicle mix per service: wheelchair-accessible share and bus type shares."""
    t = F.col("bus_type")
    known = t.isNotNull()
    return arrivals.groupBy("service_no").agg(
        F.count(F.lit(1)).alias("n_predictions"),
        _share(F.col("is_wheelchair_ok"), F.col("is_wheelchair_ok").isNotNull()).alias("wab_share"),
        _share(t == F.lit("SD"), known).alias("sd_share"),
        _share(t == F.lit("DD"), known).alias("dd_share"),
        _share(t == F.lit("BD"), known).alias("bd_share"),
        F.count_if(t.isNull()).alias("n_unknown_type"),
    )


def eta_revision_per_call(observations: DataFrame) -> DataFrame:
    """How far each call's predicted arrival moved between its first and last sighting.

    The step between consecutive sightings needs the call's own order, a window over
    the call key; the data stays in its (stop, service) partitioning, so this adds a
    sort but no exchange.
    """
    w = Window.partitionBy(*CALL_KEY).orderBy("polled_at")
    steps = observations.select(
        "call_id", *CALL_KEY, "polled_at", "eta",
        F.abs(micros_between("eta", F.lag("eta").over(w))).alias("_step"),
    )
    per_call = steps.groupBy("call_id", *CALL_KEY).agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.min_by("eta", "polled_at").alias("first_eta"),
        F.max_by("eta", "polled_at").alias("last_eta"),
        F.max("_step").alias("_max_step"),
    )
    return per_call.select(
        "call_id", "n_sightings", "first_eta", "last_eta",
        tenths_of_minute(micros_between("last_eta", "first_eta")).alias("revision_minutes"),
        tenths_of_minute(F.coalesce("_max_step", F.lit(0))).alias("max_step_minutes"),
    )


def excess_wait_time(schedule_rows: DataFrame) -> DataFrame:
    """Excess waiting time per stop, service and period, the usual regularity measure for frequent services.

    A rider arriving at random waits on average sum(h^2) / (2 * sum(h)) over the observed
    headways h, which grows with irregularity even at a fixed mean headway.  The scheduled
    wait is half the timetable's maximum gap; the excess is the difference (NULL without a
    schedule).  ``headway_cv`` is the coefficient of variation of the headways.
    """
    h = F.col("headway_minutes").cast("double")
    per = schedule_rows.groupBy("bus_stop_code", "service_no", "period").agg(
        F.count(F.lit(1)).alias("n_headways"),
        F.avg(h).alias("mean_headway"),
        F.stddev_pop(h).alias("_sd"),
        F.sum(h * h).alias("_h2"),
        F.sum(h).alias("_h"),
        F.avg(F.col("scheduled_max_minutes").cast("double")).alias("_sched"),
    )
    actual = F.when(F.col("_h") > 0, F.col("_h2") / (F.lit(2.0) * F.col("_h")))
    return per.select(
        "bus_stop_code", "service_no", "period", "n_headways", "mean_headway",
        F.when(F.col("mean_headway") > 0, F.col("_sd") / F.col("mean_headway")).alias("headway_cv"),
        actual.alias("actual_wait_minutes"),
        (F.col("_sched") / F.lit(2.0)).alias("scheduled_wait_minutes"),
        (actual - F.col("_sched") / F.lit(2.0)).alias("excess_wait_minutes"),
    )
