"""Reliability facts: what happened to each bus, how wrong its predictions were,
and how regular the service ran against its timetable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import (
    horizon_of,
    iso_weekday,
    local_wall_clock,
    micros_between,
    minutes_between,
    period_of,
    period_value,
)
from kerbside.operators import chunked
from kerbside.settings import DEFAULT_SETTINGS, Settings
from kerbside.sources.storage import checkpointed

KEY = ["bus_stop_code", "service_no"]
CALL_KEY = ["bus_stop_code", "service_no", "session_no", "bus_index"]

CALL_COLUMNS = [
    "call_id", "bus_stop_code", "service_no", "session_no", "bus_index", "first_seen_at",
    "last_seen_at", "n_sightings", "last_eta", "last_was_gps", "last_minutes_away",
    "next_poll_after_last", "outcome", "arrived_at",
]


def _outcome(last_eta: F.Column, next_poll: F.Column, settings: Settings) -> tuple[F.Column, F.Column]:
    """(outcome, arrived_at) of a call from its last ETA and the poll after its last sighting."""
    arrived = micros_between(last_eta, next_poll) <= F.lit(settings.arrival_tolerance_us)
    outcome = (
        F.when(next_poll.isNull(), F.lit("unknown"))
        .when(arrived, F.lit("arrived"))
        .otherwise(F.lit("vanished"))
    )
    return outcome, F.when(next_poll.isNotNull() & arrived, last_eta)


def bus_calls(observations: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per call, summarised by its last sighting and labelled by outcome.

    The last sighting's values are taken with ``max_by``, which keeps a NULL value
    rather than falling back to an earlier sighting.  No next poll means 'unknown';
    a last ETA at most the tolerance after the next poll means 'arrived'.  The
    grouping keys include stop and service, so the aggregate reuses the tracking
    chain's partitioning.
    """
    def last(c: str):
        return F.max_by(F.col(c), F.col("polled_at"))

    calls = observations.groupBy("call_id", *CALL_KEY).agg(
        F.min("polled_at").alias("first_seen_at"),
        F.max("polled_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("n_sightings"),
        last("eta").alias("last_eta"),
        last("is_monitored").alias("last_was_gps"),
        last("minutes_away").alias("last_minutes_away"),
        last("next_poll_in_session").alias("next_poll_after_last"),
    )
    outcome, arrived_at = _outcome(F.col("last_eta"), F.col("next_poll_after_last"), settings)
    return calls.select(*CALL_COLUMNS[:-2], outcome.alias("outcome"), arrived_at.alias("arrived_at"))


PREDICTION_COLUMNS = [
    "call_id", "polled_at", "bus_stop_code", "service_no", "slot", "predicted_arrival",
    "minutes_away", "is_monitored", "outcome", "arrived_at", "is_ground_truth",
    "error_minutes", "horizon",
]


def score_predictions(observations: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each prediction with its call's outcome, its signed error (positive = the bus came
    later) and its horizon.

    Every prediction is graded against the same call summary ``bus_calls`` gives, but
    the summary is taken with window aggregates over the call key rather than by
    joining the call table back: one pass over the observations, no second copy of
    the tracking plan, and no join whose build side could grow with the log.  The
    call's last sighting is ``is_ground_truth`` and is never scored, since the
    arrival time is inferred from it.
    """
    call = Window.partitionBy(*CALL_KEY)
    last_seen = F.max("polled_at").over(call)
    last_eta = F.max_by("eta", "polled_at").over(call)
    next_poll = F.max_by("next_poll_in_session", "polled_at").over(call)
    summarised = observations.select(
        "*", last_seen.alias("_last_seen"), last_eta.alias("_last_eta"), next_poll.alias("_next_poll")
    )
    outcome, arrived_at = _outcome(F.col("_last_eta"), F.col("_next_poll"), settings)
    graded = summarised.select("*", outcome.alias("outcome"), arrived_at.alias("arrived_at"))
    scored = F.col("polled_at") < F.col("_last_seen")
    return graded.select(
        "call_id",
        "polled_at",
        *KEY,
        "slot",
        F.col("eta").alias("predicted_arrival"),
        "minutes_away",
        "is_monitored",
        "outcome",
        "arrived_at",
        (F.col("polled_at") == F.col("_last_seen")).alias("is_ground_truth"),
        F.when(scored, minutes_between("arrived_at", "eta")).alias("error_minutes"),
        horizon_of("minutes_away").alias("horizon"),
    )


HEADWAY_COLUMNS = [
    "bus_stop_code", "service_no", "session_no", "bus_index", "arrived_at",
    "previous_arrived_at", "headway_minutes",
]


SESSION_KEY = ["bus_stop_code", "service_no", "session_no"]
ARRIVAL_ORDER = ["arrived_at", "bus_index"]


def _session_neighbours(df: DataFrame, lags: dict, leads: dict, settings: Settings) -> DataFrame:
    """lag / lead within a session in arrival order, split into time chunks when configured."""
    if settings.window_chunk_us:
        dealt = chunked.deal(df, SESSION_KEY, "arrived_at", settings.window_chunk_us)
        return chunked.neighbours(dealt, SESSION_KEY, ARRIVAL_ORDER, lags, leads).drop(chunked.CHUNK)
    w = Window.partitionBy(*SESSION_KEY).orderBy(*ARRIVAL_ORDER)
    return df.select(
        "*",
        *[F.lag(src).over(w).alias(out) for out, src in lags.items()],
        *[F.lead(src).over(w).alias(out) for out, src in leads.items()],
    )


VANISH_RECOVERY_COLUMNS = [
    "call_id", "bus_stop_code", "service_no", "session_no", "bus_index", "last_seen_at", "last_eta",
    "is_recovered", "recovered_call_id", "recovered_bus_index", "reappeared_at", "eta_shift_minutes",
]


def _one_to_one(pairs: DataFrame) -> DataFrame:
    """Of possible matches ``m`` per call, one each, so that none goes to two calls.

    Every call asks for its least match, and a match takes the call whose ``turn`` is first.
    Calls that were turned down ask for their next match, until none is.
    """
    while True:
        asked = pairs.withColumn("asks", F.col("m") == F.min("m").over(Window.partitionBy("call_id")))
        first = F.min(F.when(F.col("asks"), F.col("turn"))).over(Window.partitionBy("m.recovered_call_id"))
        asked = checkpointed(asked.withColumn("refused", F.col("asks") & (F.col("turn") != first)))
        if asked.where("refused").isEmpty():
            return asked.where("asks").select("call_id", "m")
        pairs = asked.where(~F.col("refused")).select("call_id", "turn", "m")


def vanish_recovery(
    observations: DataFrame, calls: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each vanished call, with the later call of its session that looks like the same bus.

    A bus can drop out of the feed and come back a poll later under another slot, which
    the tracker counts as a vanished call followed by a new one.  The match for a
    vanished call is the call of the same stop, service and session that is first seen
    after the vanished call's last sighting with a first ETA within
    ``recovery_tolerance_us`` of the vanished call's last ETA; the earliest such call
    wins (then the lower bus index).  One bus cannot be two, so a later call recovers one
    vanished call at most: the one last seen first (then the lower bus index) chooses first.
    Unmatched vanished calls are kept with ``is_recovered`` false.

    Candidates are joined on stop, service, session and an ETA bucket one tolerance
    wide, each vanished call probing its own bucket and the two beside it, so a call
    only meets calls due within a few minutes of it, never every call of a long session.
    """
    tol = settings.recovery_tolerance_us
    firsts = observations.groupBy("call_id", *CALL_KEY).agg(
        F.min("polled_at").alias("first_seen_at"),
        F.min_by("eta", "polled_at").alias("first_eta"),
    )

    def bucket_of(c: str) -> F.Column:
        return F.floor(F.unix_micros(F.col(c)) / F.lit(tol)).cast("long")

    candidates = firsts.where(F.col("first_eta").isNotNull()).select(
        *KEY, "session_no",
        F.col("call_id").alias("recovered_call_id"),
        F.col("bus_index").alias("recovered_bus_index"),
        F.col("first_seen_at").alias("reappeared_at"),
        "first_eta",
        bucket_of("first_eta").alias("_bucket"),
    )
    vanished = calls.where(F.col("outcome") == F.lit("vanished")).select(
        "call_id", *CALL_KEY, "last_seen_at", "last_eta",
    )
    turn = F.struct("last_seen_at", "bus_index", "call_id").alias("turn")
    probes = vanished.where(F.col("last_eta").isNotNull()).select(
        "call_id", *KEY, "session_no", "last_seen_at", "last_eta", turn,
        F.explode(F.sequence(bucket_of("last_eta") - 1, bucket_of("last_eta") + 1)).alias("_bucket"),
    )
    near = F.abs(micros_between("first_eta", "last_eta")) <= F.lit(tol)
    pairs = probes.join(candidates, [*KEY, "session_no", "_bucket"]).where(
        (F.col("reappeared_at") > F.col("last_seen_at")) & near
    )
    match = F.struct("reappeared_at", "recovered_bus_index", "recovered_call_id", "first_eta", "last_eta").alias("m")
    best = _one_to_one(pairs.select("call_id", "turn", match))
    return vanished.join(best, "call_id", "left").select(
        "call_id", *CALL_KEY, "last_seen_at", "last_eta",
        F.col("m").isNotNull().alias("is_recovered"),
        F.col("m.recovered_call_id").alias("recovered_call_id"),
        F.col("m.recovered_bus_index").alias("recovered_bus_index"),
        F.col("m.reappeared_at").alias("reappeared_at"),
        minutes_between(F.col("m.first_eta"), F.col("m.last_eta")).alias("eta_shift_minutes"),
    )


def headways(calls: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Minutes since the previous arrived bus of the same stop, service and session.

    Ordered by arrival time (bus index breaks ties), so a gap spans any ghost bus;
    each session's first arrival has no predecessor and gives no row.
    """
    arrived = calls.where(F.col("outcome") == F.lit("arrived")).select(*CALL_KEY, "arrived_at")
    arrivals = _session_neighbours(arrived, {"previous_arrived_at": "arrived_at"}, {}, settings)
    return arrivals.where(F.col("previous_arrived_at").isNotNull()).select(
        *HEADWAY_COLUMNS[:-1],
        minutes_between("arrived_at", "previous_arrived_at").alias("headway_minutes"),
    )


def stop_directions(routes: DataFrame) -> DataFrame:
    """The lowest direction in which each service calls at each stop."""
    return (
        routes.where(F.col("service_no").isNotNull() & F.col("bus_stop_code").isNotNull())
        .groupBy("service_no", "bus_stop_code")
        .agg(F.min("direction").alias("direction"))
    )


SCHEDULE_COLUMNS = [
    "bus_stop_code", "service_no", "session_no", "bus_index", "arrived_at", "arrived_at_local",
    "previous_arrived_at", "headway_minutes", "is_weekday", "period", "scheduled_max_minutes",
]


def headways_vs_schedule(
    headway_rows: DataFrame,
    directions: DataFrame,
    services: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Each headway in local time, with its weekday flag, timetable period and scheduled maximum gap.

    The schedule comes from the service row of the lowest direction serving the stop;
    either lookup missing leaves it NULL.  Both lookups are network-sized dimensions
    (bounded by the route table, not by the log), so Spark broadcasts them under its
    size threshold and falls back to a shuffle join above it.
    """
    # one schedule per (service, direction); repeated service records collapse (largest bound wins)
    bounds = ["am_peak_freq_max", "am_offpeak_freq_max", "pm_peak_freq_max", "pm_offpeak_freq_max"]
    sched = services.groupBy("service_no", "direction").agg(*[F.max(b).alias(b) for b in bounds])
    timed = (
        headway_rows.join(directions, ["service_no", "bus_stop_code"], "left")
        .join(sched, ["service_no", "direction"], "left")
        .withColumn("period", period_of("arrived_at", settings))
    )
    scheduled = period_value("period", {
        "AM peak": F.col("am_peak_freq_max"),
        "AM off-peak": F.col("am_offpeak_freq_max"),
        "PM peak": F.col("pm_peak_freq_max"),
        "PM off-peak": F.col("pm_offpeak_freq_max"),
    })
    return timed.select(
        "bus_stop_code", "service_no", "session_no", "bus_index", "arrived_at",
        local_wall_clock("arrived_at", settings).alias("arrived_at_local"),
        "previous_arrived_at", "headway_minutes",
        (iso_weekday("arrived_at", settings) <= F.lit(5)).alias("is_weekday"),
        "period",
        scheduled.cast("int").alias("scheduled_max_minutes"),
    )


def exact_percentile(c: str, p: float):
    """Exact percentile with linear interpolation between neighbouring ordered values.

    Spark's ``percentile`` keeps a count per distinct value and merges the counts
    map-side, so its buffer grows with the distinct values of a group, not its rows.
    The minute columns it is used on are rounded to tenths, so even a group holding a
    third of all rows carries a few thousand entries at most.
    """
    return F.percentile(F.col(c).cast("double"), F.lit(p))


def eta_error_profile(predictions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per horizon (or any grouping): scored predictions and the p10, median and p90 error."""
    return (
        predictions.where(F.col("error_minutes").isNotNull())
        .groupBy(*(by or ["horizon"]))
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            exact_percentile("error_minutes", 0.1).alias("p10"),
            exact_percentile("error_minutes", 0.5).alias("median"),
            exact_percentile("error_minutes", 0.9).alias("p90"),
        )
    )


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def outcome_rates(calls: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Shares of calls that arrived, vanished (ghost buses) or stayed unknown."""
    by = by or KEY
    o = F.col("outcome")
    return calls.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_calls"),
        _share(o == F.lit("arrived")).alias("arrived_share"),
        _share(o == F.lit("vanished")).alias("vanished_share"),
        _share(o == F.lit("unknown")).alias("unknown_share"),
    )


def gps_coverage(arrivals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Share of predictions backed by live GPS, per stop and slot (or any grouping)."""
    by = by or ["bus_stop_code", "slot"]
    return arrivals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_predictions"),
        _share(F.col("is_monitored")).alias("gps_share"),
    )


def bunching(schedule_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Flag bunched buses and whether the gap after each one exceeds the timetable."""
    rows = schedule_rows.select(
        "bus_stop_code", "service_no", "session_no", "bus_index", "arrived_at", "headway_minutes",
        "scheduled_max_minutes",
    )
    nxt = _session_neighbours(
        rows, {}, {"next_headway_minutes": "headway_minutes", "_next_schedule": "scheduled_max_minutes"}, settings
    )
    return nxt.select(
        "bus_stop_code", "service_no", "session_no", "bus_index", "arrived_at", "headway_minutes",
        (F.col("headway_minutes") <= F.lit(settings.bunched_minutes)).alias("is_bunched"),
        "next_headway_minutes",
        (F.col("next_headway_minutes") > F.col("_next_schedule")).alias("next_exceeds_schedule"),
    )


def reliability_ranking(schedule_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k services per period with the largest share of gaps above the timetable.

    This is a top-k report, so the limit is the feature.  Ranking runs over one row
    per (period, service), already aggregated.
    """
    scored = schedule_rows.where(F.col("scheduled_max_minutes").isNotNull())
    agg = scored.groupBy("period", "service_no").agg(
        F.count(F.lit(1)).alias("n_headways"),
        _share(F.col("headway_minutes") > F.col("scheduled_max_minutes")).alias("share_above"),
        exact_percentile("headway_minutes", 0.5).alias("median_headway"),
        exact_percentile("headway_minutes", 0.9).alias("p90_headway"),
    )
    w = Window.partitionBy("period").orderBy(F.desc("share_above"), F.desc("n_headways"), F.asc("service_no"))
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "period", "rank", "service_no", "n_headways", "share_above", "median_headway", "p90_headway"
    )
