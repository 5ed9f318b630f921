"""Incremental refresh of the tracked calls when new snapshots arrive.

Session numbers count from the start of each (stop, service) history, so a
new poll can only change the session holding the last stored poll before it
and everything after.  For every key touched by new polls the refresh finds
that restart session, recomputes the tracking chain from its first poll (with
session numbers offset so they continue the stored numbering), and replaces
that session and all later ones.  Calls of untouched keys, and earlier
sessions of touched keys, are carried over unchanged.  A late poll may split or
merge sessions, and calls that were 'unknown' may resolve; the result equals a
full rebuild over the new log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import wall_clock
from kerbside.operators.chunked import same_keys
from kerbside.operators import reliability, staging, tracking
from kerbside.settings import DEFAULT_SETTINGS, Settings
from kerbside.sources.storage import checkpointed

KEY = ["bus_stop_code", "service_no"]
SESSION_STATE = ["bus_stop_code", "service_no", "polled_at", "session_no", "is_new_session"]


@dataclass
class TrackingState:
    """What a refresh needs from the previous build: session of every poll, and the calls."""

    sessions: DataFrame
    calls: DataFrame


def full_state(snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> TrackingState:
    """Tracking state computed from a whole snapshot log."""
    arrivals = staging.flatten_arrivals(snapshots, staging.TRACKING_COLUMNS)
    sessions = tracking.sessionize_polls(tracking.align_polls(tracking.pivot_polls(arrivals, settings)), settings)
    calls = reliability.bus_calls(tracking.track_observations(sessions), settings)
    return TrackingState(sessions.select(*SESSION_STATE), calls)


def touched_keys(new_snapshots: DataFrame) -> DataFrame:
    """(stop, service) keys with staged predictions in ``new_snapshots`` and their earliest new poll."""
    fresh = staging.flatten_arrivals(new_snapshots, ["bus_stop_code", "service_no", "polled_at"])
    return fresh.groupBy(*KEY).agg(F.min("polled_at").alias("t_new"))


def restart_points_for(sessions: DataFrame, touched: DataFrame) -> DataFrame:
    """Restart points of ``touched`` keys, looked up in ``sessions`` (see ``restart_points``)."""
    before = sessions.transform(same_keys(touched, KEY, "inner")).where(F.col("polled_at") < F.col("t_new"))
    last_before = before.groupBy(*KEY).agg(F.max_by("session_no", "polled_at").alias("restart_session"))
    starts = (
        sessions.where(F.col("is_new_session"))
        .transform(same_keys(last_before, KEY, "inner"))
        .where(F.col("session_no") == F.col("restart_session"))
        .select(*KEY, F.col("polled_at").alias("restart_at"), "restart_session")
    )
    return touched.transform(same_keys(starts, KEY, "left")).select(
        *KEY, "restart_at", "t_new",
        F.coalesce("restart_session", F.lit(1)).cast("long").alias("restart_session"),
    )


def restart_points(state: TrackingState, new_snapshots: DataFrame) -> DataFrame:
    """Per touched key: where recomputation starts and the session-number offset.

    ``restart_at`` is the first poll of the stored session holding the last stored
    poll before the key's earliest new poll (NULL: recompute the key's whole
    history); ``restart_session`` is that session's number (1 when NULL).
    """
    return restart_points_for(state.sessions, touched_keys(new_snapshots))


def key_summary(sessions: DataFrame) -> DataFrame:
    """Per key: its newest poll, that poll's session number and the session's first poll."""
    last = sessions.groupBy(*KEY).agg(
        F.max("polled_at").alias("last_polled_at"),
        F.max_by("session_no", "polled_at").alias("last_session_no"),
    )
    starts = sessions.where(F.col("is_new_session")).select(
        *KEY, F.col("session_no").alias("last_session_no"), F.col("polled_at").alias("last_session_start")
    )
    return last.transform(same_keys(starts, [*KEY, "last_session_no"], "left")).select(
        *KEY, "last_polled_at", "last_session_no", "last_session_start"
    )


def retracked_sessions(points: DataFrame, log: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Sessions of the keys in ``points`` from their restart points on, numbered as a full rebuild numbers them."""
    # a key with no stored poll before its new ones has nothing earlier to re-read; the
    # bound comes back as a literal so the log scan can prune by it
    earliest = points.agg(F.min(F.coalesce("restart_at", "t_new"))).first()[0]
    stops = points.select("bus_stop_code").distinct()
    window = log.where(F.col("polled_at") >= F.lit(earliest)).transform(same_keys(stops, ["bus_stop_code"], "left_semi"))
    arrivals = (
        staging.flatten_arrivals(window, staging.TRACKING_COLUMNS)
        .transform(same_keys(points, KEY, "inner"))
        .where(F.col("restart_at").isNull() | (F.col("polled_at") >= F.col("restart_at")))
        .drop("restart_at", "t_new")
    )
    # recomputed sessions continue the stored numbering
    sessions = tracking.sessionize_polls(
        tracking.align_polls(tracking.pivot_polls(arrivals.drop("restart_session"), settings)), settings
    )
    offsets = points.select(*KEY, (F.col("restart_session") - F.lit(1)).alias("_offset"))
    return sessions.transform(same_keys(offsets, KEY, "inner")).withColumn(
        "session_no", F.col("session_no") + F.col("_offset")
    ).drop("_offset")


def refresh(
    state: TrackingState,
    new_snapshots: DataFrame,
    log: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    points: DataFrame | None = None,
) -> TrackingState:
    """The tracking state after ``new_snapshots`` joined ``log`` (which already holds them).

    Only the touched keys' snapshots from their restart points are parsed again; the
    scan of the log is narrowed to polls at or after the earliest restart point.
    """
    points = restart_points(state, new_snapshots) if points is None else points
    sessions = retracked_sessions(points, log, settings)
    calls = reliability.bus_calls(tracking.track_observations(sessions), settings)

    replaced = points.select(*KEY, "restart_session")

    def keep(old: DataFrame) -> DataFrame:
        marked = old.transform(same_keys(replaced, KEY, "left"))
        return marked.where(
            F.col("restart_session").isNull() | (F.col("session_no") < F.col("restart_session"))
        ).drop("restart_session")

    return TrackingState(
        keep(state.sessions).unionByName(sessions.select(*SESSION_STATE)),
        keep(state.calls).unionByName(calls.select(*state.calls.columns)),
    )


def write_state(state: TrackingState, path: str) -> TrackingState:
    """Write a complete state version and read it back (lineage cut at the files)."""
    state.sessions.write.mode("errorifexists").parquet(f"{path}/sessions")
    state.calls.write.mode("errorifexists").parquet(f"{path}/calls")
    spark = state.calls.sparkSession
    return TrackingState(spark.read.parquet(f"{path}/sessions"), spark.read.parquet(f"{path}/calls"))


# Partition column of the stored state: the UTC date of a session row's poll, and of a
# call's first sighting.  A refresh only rewrites the dates at or after its earliest
# restart point.
STATE_DAY = "state_day"


def _day(ts: str) -> F.Column:
    return F.to_date(wall_clock(ts, 0))


# How far back a late poll's restart point is first looked for before the whole history.
LATE_LOOKBACK_DAYS = 2


def write_partitioned_state(state: TrackingState, path: str) -> None:
    """Write a whole state, partitioned by date, as the starting point of in-place refreshes.

    Besides sessions and calls, a small per-key summary (newest poll, its session and the
    session's start) lets a refresh find restart points without scanning the sessions.
    """
    key_summary(state.sessions).write.mode("errorifexists").parquet(f"{path}/keys")
    state.sessions.withColumn(STATE_DAY, _day("polled_at")).write.mode("errorifexists").partitionBy(
        STATE_DAY
    ).parquet(f"{path}/sessions")
    state.calls.withColumn(STATE_DAY, _day("first_seen_at")).write.mode("errorifexists").partitionBy(
        STATE_DAY
    ).parquet(f"{path}/calls")


def _stored(spark, path: str, name: str) -> DataFrame:
    """Sessions or calls as stored, without the empty rows that stand for emptied dates."""
    when = {"sessions": "polled_at", "calls": "first_seen_at"}[name]
    return spark.read.parquet(f"{path}/{name}").where(F.col(when).isNotNull())


def read_partitioned_state(spark, path: str) -> TrackingState:
    return TrackingState(
        _stored(spark, path, "sessions").drop(STATE_DAY),
        _stored(spark, path, "calls").drop(STATE_DAY),
    )


def refresh_in_place(
    spark, path: str, new_snapshots: DataFrame, log, settings: Settings = DEFAULT_SETTINGS
) -> TrackingState:
    """Refresh the state stored under ``path`` for ``new_snapshots``, rewriting only recent dates.

    Every changed session starts at or after its key's restart point, so only the date
    partitions from the earliest restart date on are rewritten (dynamic partition
    overwrite); older dates are neither read for rewriting nor written.  Replaying the
    same snapshots gives the same state, so a retried micro-batch converges.  ``log`` is the
    snapshot log holding the new snapshots, as a ``SnapshotLog`` (read from the restart
    point on) or a DataFrame.
    """
    sessions_all = _stored(spark, path, "sessions")
    calls_all = _stored(spark, path, "calls")
    try:
        keys = checkpointed(spark.read.parquet(f"{path}/keys"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # the summary is derived data: rebuild it from the sessions when it is missing
        keys = checkpointed(key_summary(sessions_all.drop(STATE_DAY)))
    touched = checkpointed(touched_keys(new_snapshots).transform(same_keys(keys, KEY, "left")))
    if touched.limit(1).count() == 0:
        return read_partitioned_state(spark, path)
    # in order (the usual case): the restart session is the key's newest one, from the summary
    in_order = touched.where(F.col("last_polled_at").isNull() | (F.col("t_new") > F.col("last_polled_at"))).select(
        *KEY, F.col("last_session_start").alias("restart_at"), "t_new",
        F.coalesce("last_session_no", F.lit(1)).cast("long").alias("restart_session"),
    )
    late = touched.where(F.col("t_new") <= F.col("last_polled_at")).select(*KEY, "t_new")
    points = in_order
    first_late = late.select(F.min("t_new")).first()[0]
    if first_late is not None:
        # late polls: look back a few recent dates first, then the whole history for the rest
        horizon = F.date_sub(F.to_date(wall_clock(F.lit(first_late).cast("timestamp"), 0)), LATE_LOOKBACK_DAYS)
        recent_sessions = sessions_all.where(F.col(STATE_DAY) >= horizon).drop(STATE_DAY)
        near = checkpointed(restart_points_for(recent_sessions, late))
        unresolved = near.where(F.col("restart_at").isNull()).select(*KEY, "t_new")
        far = restart_points_for(sessions_all.drop(STATE_DAY), unresolved)
        points = points.unionByName(near.where(F.col("restart_at").isNotNull())).unionByName(far)
    points = checkpointed(points)
    first_day = points.select(F.min(F.coalesce("restart_at", "t_new"))).first()[0]
    cutoff = F.to_date(wall_clock(F.lit(first_day).cast("timestamp"), 0))
    recent = TrackingState(
        sessions_all.where(F.col(STATE_DAY) >= cutoff).drop(STATE_DAY),
        calls_all.where(F.col(STATE_DAY) >= cutoff).drop(STATE_DAY),
    )
    # restart points come from the whole state; only the recent dates are replaced.  Both
    # outputs are materialised before either write, since each write replaces files the
    # other's plan reads.
    if hasattr(log, "read"):
        # a SnapshotLog: read only the polls from the earliest restart point on
        log = log.read(since=first_day)
    refreshed = refresh(TrackingState(recent.sessions, recent.calls), new_snapshots, log, settings, points=points)
    new_sessions = checkpointed(refreshed.sessions)
    outputs = [
        ("sessions", new_sessions, "polled_at"),
        ("calls", checkpointed(refreshed.calls), "first_seen_at"),
    ]
    # touched keys get a new summary from their recomputed sessions; others keep theirs
    touched_sessions = new_sessions.transform(same_keys(points.select(*KEY), KEY, "left_semi"))
    new_keys = checkpointed(
        keys.transform(same_keys(points.select(*KEY), KEY, "left_anti")).unionByName(key_summary(touched_sessions))
    )
    new_keys.write.mode("overwrite").parquet(f"{path}/keys")
    stored = {"sessions": recent.sessions, "calls": recent.calls}
    for name, df, ts in outputs:
        # A date whose rows all moved to another one is overwritten with an empty row.
        dated = df.withColumn(STATE_DAY, _day(ts))
        left = stored[name].select(_day(ts).alias(STATE_DAY)).distinct().join(dated.select(STATE_DAY).distinct(), STATE_DAY, "left_anti")
        (
            dated.unionByName(checkpointed(left), allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(STATE_DAY)
            .parquet(f"{path}/{name}")
        )
    return read_partitioned_state(spark, path)
