"""Keep the reliability tables current as snapshots land.

New polls can only change the session they fall into and the later ones of their stop and
service.  A refresh tracks just those again, from the stored observations' restart points, and
derives calls, graded predictions and headways from them.  Dates on which this gives the rows
that are stored already are left alone; the others are replaced in one commit, so readers see
all tables before the refresh or after it.  The result equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.columns import wall_clock
from kerbside.operators import profiles, reliability, tracking
from kerbside.operators.chunked import same_keys
from kerbside.plans.chain import ReliabilityChain
from kerbside.plans.incremental import KEY, retracked_sessions, touched_keys
from kerbside.settings import DEFAULT_SETTINGS, Settings
from kerbside.sources.storage import checkpointed
from kerbside.sources.versions import DAY, DatedTables, Version

OBSERVATIONS, CALLS, PREDICTIONS, HEADWAYS, DAILY = (
    "track_observations", "bus_calls", "score_predictions", "headways_vs_schedule", "service_daily_reliability")
# The instant whose UTC date decides where a row is stored.
STORED_BY = {OBSERVATIONS: "polled_at", CALLS: "first_seen_at", PREDICTIONS: "polled_at", HEADWAYS: "arrived_at"}
# A restart point is first looked for this many days before the earliest new poll.
LOOKBACK_DAYS = 2


def _dated(name: str, rows: DataFrame) -> DataFrame:
    return rows.withColumn(DAY, F.col("local_date") if name == DAILY else F.to_date(wall_clock(STORED_BY[name], 0)))


def _tracked_again(rows: DataFrame) -> Column:
    """Whether a stored row, joined with its key's restart point, belongs to a session that is tracked again."""
    if "session_no" in rows.columns:
        return F.coalesce(F.col("session_no") >= F.col("restart_session"), F.lit(False))
    return F.col("restart_session").isNotNull() & F.coalesce(F.col("polled_at") >= F.col("restart_at"), F.lit(True))


def _sums(rows: DataFrame, side: str) -> DataFrame:
    """Per date: number of rows, and a sum of row fingerprints that does not depend on their order."""
    columns = [F.col(c) for c in rows.columns if c != DAY]
    row = F.xxhash64(F.array(*(c.isNull() for c in columns)), *columns).cast("decimal(38,0)")
    return rows.groupBy(DAY).agg(F.struct(F.count("*"), F.sum(row)).alias(side))


def changed_days(old: DataFrame, new: DataFrame) -> set[str]:
    """Dates on which two tables with a date column hold different rows."""
    both = _sums(old, "old").join(_sums(new, "new"), DAY, "full_outer")
    return {str(row[0]) for row in both.where(~F.col("old").eqNullSafe(F.col("new"))).select(DAY).collect()}


def restart_points(version: Version, touched: DataFrame) -> DataFrame:
    """Per touched key, the session that its earliest new poll may change, and that session's first poll.

    It is the session of the last stored poll before the new one; without any, the key's whole
    history is tracked again (``restart_at`` is null).
    """
    def find(days: set[str] | None, keys: DataFrame) -> DataFrame:
        polls = version.read(OBSERVATIONS, days).select(*KEY, "polled_at", "session_no").transform(same_keys(keys, KEY, "inner"))
        sessions = polls.where(F.col("polled_at") < F.col("t_new")).groupBy(*KEY, "session_no").agg(
            F.min("polled_at").alias("restart_at"), F.max("polled_at").alias("last"))
        last = F.max_by(F.struct("restart_at", "session_no"), F.col("last"))
        found = sessions.groupBy(*KEY).agg(last.alias("at")).select(*KEY, "at.restart_at", F.col("at.session_no").alias("restart_session"))
        return checkpointed(keys.transform(same_keys(found, KEY, "left")))

    earliest = touched.agg(F.to_date(wall_clock(F.min("t_new"), 0))).first()[0]
    first = str(earliest - dt.timedelta(days=LOOKBACK_DAYS))
    near = find({day for day in version.days(OBSERVATIONS) if day >= first}, touched)
    # a session seen on the first of these dates may have begun before it
    settled = F.coalesce(F.to_date(wall_clock("restart_at", 0)) > F.lit(first), F.lit(False))
    far = find(None, near.where(~settled).select(*KEY, "t_new"))
    points = near.where(settled).unionByName(far)
    return checkpointed(points.withColumn("restart_session", F.coalesce("restart_session", F.lit(1)).cast("long")))


class ReliabilityTables:
    """Observations, calls, graded predictions, headways against the timetable and the daily report, as stored tables."""

    def __init__(self, spark: SparkSession, root: str, reference: DataFrame, settings: Settings = DEFAULT_SETTINGS):
        self.tables, self.reference, self.settings = DatedTables(spark, root), reference, settings

    def _derived(self, observations: DataFrame, names: list[str]) -> dict[str, DataFrame]:
        chain = ReliabilityChain(None, self.reference, settings=self.settings)
        chain.__dict__["observations"] = observations
        made = {OBSERVATIONS: lambda: observations, PREDICTIONS: lambda: chain.predictions, HEADWAYS: lambda: chain.schedule}
        if CALLS in names or HEADWAYS in names:
            chain.__dict__["calls"] = checkpointed(chain.calls)
            made[CALLS] = lambda: chain.calls
        return {name: made[name]() for name in [OBSERVATIONS, *names] if name in made}

    def build(self, snapshots: DataFrame, names: list[str] = [CALLS, PREDICTIONS, HEADWAYS, DAILY]) -> None:
        """Write the named tables, and the observations that refreshes start from, for a whole log."""
        version = self.tables.current()
        observations = checkpointed(ReliabilityChain(snapshots, settings=self.settings).observations)
        for name, rows in self._derived(observations, names).items():
            version.replace(name, _dated(name, rows), version.days(name))
        if DAILY in names:
            daily = profiles.service_daily_reliability(version.read(CALLS), version.read(HEADWAYS), self.settings)
            version.replace(DAILY, _dated(DAILY, daily), version.days(DAILY))
        version.commit()

    def refresh(self, new_snapshots: DataFrame, log: DataFrame) -> dict[str, set[str]]:
        """Bring every stored table up to date with ``new_snapshots``, which ``log`` already holds.

        Returns the dates rewritten per table.  Refreshing again with the same snapshots rewrites none.
        """
        version = self.tables.current()
        names = [name for name in version.contents if name not in (OBSERVATIONS, DAILY)]
        touched = checkpointed(touched_keys(new_snapshots))
        if touched.isEmpty():
            return {}
        points = restart_points(version, touched)
        again = checkpointed(tracking.track_observations(retracked_sessions(points, log, self.settings)))
        replaced, rewritten = points.select(*KEY, "restart_at", "restart_session"), {}
        first = points.agg(F.to_date(wall_clock(F.min(F.coalesce("restart_at", "t_new")), 0))).first()[0]
        for name, rows in self._derived(again, names).items():
            # rows of the replaced sessions lie on the restart point's date or later
            stored = version.read(name, {day for day in version.days(name) if day >= str(first)})
            old = _dated(name, stored.transform(same_keys(replaced, KEY, "left")))
            goes = _tracked_again(stored)
            new = checkpointed(_dated(name, rows.select(*stored.columns)))
            days = changed_days(old.where(goes).drop("restart_at", "restart_session"), new)
            if days:
                kept = old.where(~goes & F.col(DAY).cast("string").isin(days)).drop("restart_at", "restart_session")
                version.replace(name, kept.unionByName(new.where(F.col(DAY).cast("string").isin(days))), days)
                rewritten[name] = days
        if DAILY in version.contents:
            days = self._refresh_daily(version, rewritten.get(CALLS, set()) | rewritten.get(HEADWAYS, set()))
            rewritten |= {DAILY: days} if days else {}
        if rewritten:
            version.commit()
        return rewritten

    def _refresh_daily(self, version: Version, changed: set[str]) -> set[str]:
        """Report the local days again that rows of the changed UTC dates may belong to."""
        shift = lambda days, by: {str(dt.date.fromisoformat(day) + dt.timedelta(days=n)) for day in days for n in by}
        local = shift(changed, (-1, 0, 1))
        near = shift(local, (-1, 0, 1))
        fresh = profiles.service_daily_reliability(version.read(CALLS, near), version.read(HEADWAYS, near), self.settings)
        fresh = checkpointed(_dated(DAILY, fresh).where(F.col(DAY).cast("string").isin(local))) if local else None
        days = changed_days(_dated(DAILY, version.read(DAILY, local)), fresh) if local else set()
        if days:
            version.replace(DAILY, fresh.where(F.col(DAY).cast("string").isin(days)), days)
        return days


def changes(old: Version, new: Version, names: list[str]) -> DataFrame:
    """Per table: rows now, rows both versions hold, rows added and rows removed.

    A row held several times is kept as often as both hold it.  Only dates that were rewritten
    are compared; floats count as equal when they agree to nine decimal places.
    """
    found = None
    for name in names:
        before, after = old.days(name), new.days(name)
        differ = {day for day in before.keys() | after.keys() if before.get(day) != after.get(day)}
        same = new.read(name, after.keys() - differ).agg(F.count("*").alias("same"))
        sides = [version.read(name, differ).withColumns({"was": F.lit(1 - now), "now": F.lit(now)}) for now, version in ((0, old), (1, new))]
        columns = [F.round(c, 9).alias(c) if kind == "double" else F.col(c) for c, kind in new.read(name).dtypes]
        rows = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("was").alias("was"), F.sum("now").alias("now"))
        sums = rows.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in (
            (F.col("was"), "was"), (F.col("now"), "now"), (F.least("was", "now"), "both"))))
        line = sums.crossJoin(same).select(
            F.lit(name).alias("relation"), (F.col("now") + F.col("same")).alias("n_rows"), (F.col("both") + F.col("same")).alias("n_kept"),
            (F.col("now") - F.col("both")).alias("n_added"), (F.col("was") - F.col("both")).alias("n_removed"))
        found = line if found is None else found.unionByName(line)
    return found
