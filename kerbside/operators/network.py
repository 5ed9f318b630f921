"""Network tables: stops and route stops enriched for reporting, and journey legs
resolved against the routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.reliability import exact_percentile
from kerbside.settings import DEFAULT_SETTINGS, Settings

ONE_DAY_US = 86_400 * 1_000_000


def dim_stops(
    stops: DataFrame,
    routes: DataFrame,
    arrivals: DataFrame,
    snapshots: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    as_of=None,
) -> DataFrame:
    """Every staged stop with its distinct service count and a tracked flag.

    A stop is tracked when it had a staged prediction strictly newer than one day
    before ``as_of``, by default the newest poll of the snapshot log (a scalar
    subquery, so no wall clock and no join to a one-row table).  Both per-stop
    inputs are aggregated before joining, so the joins see one row per stop code.
    """
    as_of = snapshots.select(F.max("polled_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    n_services = (
        routes.where(F.col("bus_stop_code").isNotNull())
        .groupBy("bus_stop_code")
        .agg(F.count_distinct("service_no").alias("n_services"))
    )
    latest = arrivals.groupBy("bus_stop_code").agg(F.max("polled_at").alias("_latest"))
    tracked = latest.select(
        "bus_stop_code",
        (F.unix_micros("_latest") > F.unix_micros(as_of) - F.lit(ONE_DAY_US)).alias("_tracked"),
    )
    return (
        stops.join(n_services, "bus_stop_code", "left")
        .join(tracked, "bus_stop_code", "left")
        .select(
            "bus_stop_code", "stop_name", "road_name", "latitude", "longitude",
            F.coalesce("n_services", F.lit(0)).cast("long").alias("n_services"),
            F.coalesce("_tracked", F.lit(False)).alias("is_tracked"),
        )
    )


def dim_routes(routes: DataFrame, stops: DataFrame, services: DataFrame) -> DataFrame:
    """Each route stop with the stop's names and the service's category and peak frequencies.

    Unmatched rows are kept with NULLs; repeated matches multiply rows, as a plain
    left join does.
    """
    s = stops.select("bus_stop_code", "stop_name", "road_name")
    v = services.select(
        "service_no", "direction", "category",
        "am_peak_freq_min", "am_peak_freq_max", "pm_peak_freq_min", "pm_peak_freq_max",
    )
    return (
        routes.join(s, "bus_stop_code", "left")
        .join(v, ["service_no", "direction"], "left")
        .select(
            "service_no", "direction", "stop_sequence", "bus_stop_code", "stop_name", "road_name",
            "distance_km", "operator", "category",
            "am_peak_freq_min", "am_peak_freq_max", "pm_peak_freq_min", "pm_peak_freq_max",
        )
    )


LEG_COLUMNS = [
    "trip", "route", "leg", "service_no", "direction", "board_stop", "board_stop_name",
    "alight_stop", "alight_stop_name", "board_sequence", "alight_sequence", "n_stops",
    "ride_km", "am_peak_freq_min", "am_peak_freq_max",
]


def journey_legs(journeys: DataFrame, routes: DataFrame) -> DataFrame:
    """Resolve each leg's boarding and alighting positions, stop count and ride distance.

    ``routes`` is ``dim_routes``, joined twice on (service, direction, stop): once
    for the boarding stop and once for the alighting stop.  Text compares exactly;
    a NULL direction matches nothing; a loop visiting a stop twice multiplies rows.
    """
    j = journeys.alias("j")
    b = routes.alias("b")
    a = routes.alias("a")
    joined = j.join(
        b,
        (F.col("j.service_no") == F.col("b.service_no"))
        & (F.col("j.direction") == F.col("b.direction"))
        & (F.col("j.board_stop") == F.col("b.bus_stop_code")),
        "left",
    ).join(
        a,
        (F.col("j.service_no") == F.col("a.service_no"))
        & (F.col("j.direction") == F.col("a.direction"))
        & (F.col("j.alight_stop") == F.col("a.bus_stop_code")),
        "left",
    )
    return joined.select(
        F.col("j.trip").alias("trip"),
        F.col("j.route").alias("route"),
        F.col("j.leg").alias("leg"),
        F.col("j.service_no").alias("service_no"),
        F.col("j.direction").alias("direction"),
        F.col("j.board_stop").alias("board_stop"),
        F.col("b.stop_name").alias("board_stop_name"),
        F.col("j.alight_stop").alias("alight_stop"),
        F.col("a.stop_name").alias("alight_stop_name"),
        F.col("b.stop_sequence").alias("board_sequence"),
        F.col("a.stop_sequence").alias("alight_sequence"),
        (F.col("a.stop_sequence") - F.col("b.stop_sequence")).alias("n_stops"),
        (F.col("a.distance_km") - F.col("b.distance_km")).alias("ride_km"),
        F.col("b.am_peak_freq_min").alias("am_peak_freq_min"),
        F.col("b.am_peak_freq_max").alias("am_peak_freq_max"),
    )


def valid_leg() -> F.Column:
    """The leg order rule: both positions known and alighting after boarding."""
    return (
        F.col("board_sequence").isNotNull()
        & F.col("alight_sequence").isNotNull()
        & (F.col("alight_sequence") > F.col("board_sequence"))
    )


def journey_totals(legs: DataFrame) -> DataFrame:
    """Distance and stops per trip and route, each leg counted once.

    Among a leg's valid alternatives the shortest ride wins, then the service in text
    order, then the earliest boarding position.
    """
    w = Window.partitionBy("trip", "route", "leg").orderBy(
        F.asc_nulls_last("ride_km"), F.asc("service_no"), F.asc("board_sequence"), F.asc("alight_sequence")
    )
    kept = legs.where(valid_leg()).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return kept.groupBy("trip", "route").agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.sum("ride_km").cast("decimal(21,3)").alias("total_km"),
        F.sum(F.col("n_stops").cast("long")).alias("total_stops"),
    )


def commute_wait_report(journeys: DataFrame, schedule_rows: DataFrame) -> DataFrame:
    """Observed waits at each leg's boarding stop, per timetable period.

    The journey table is a handful of legs; it is joined to the headways on
    (stop, service) so only those stops' headways are aggregated.
    """
    legs = journeys.select("trip", "route", "leg", "service_no", "board_stop").distinct()
    h = schedule_rows.select(
        F.col("bus_stop_code").alias("board_stop"), "service_no", "period", "headway_minutes",
        "scheduled_max_minutes",
    )
    above = F.when(
        F.col("scheduled_max_minutes").isNotNull(),
        F.when(F.col("headway_minutes") > F.col("scheduled_max_minutes"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return (
        legs.join(h, ["board_stop", "service_no"], "inner")
        .groupBy("trip", "route", "leg", "service_no", "board_stop", "period")
        .agg(
            F.count(F.lit(1)).alias("n_headways"),
            exact_percentile("headway_minutes", 0.5).alias("median_headway"),
            exact_percentile("headway_minutes", 0.9).alias("p90_headway"),
            F.avg(above).alias("share_above"),
        )
    )
