"""Buses followed from stop to stop: their identity, where they bunch, and whether ghosts were real.

The feed names no vehicle.  Calls of several stops are tied to one bus by the positions they
share (see ``trips``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import exact_minutes, micros_between
from kerbside.operators.lookups import stop_positions
from kerbside.operators.trips import sightings
from kerbside.settings import DEFAULT_SETTINGS, Settings
from kerbside.sources.storage import checkpointed

ROUTE = ["service_no", "direction"]


def follow_buses(rides: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per direction and call of ``rides`` with its bus: ``bus_id``, the call the bus was first seen at.

    A call's predecessor is the call at the stop nearest before it from which the same bus came.
    Every round lets each call point where its predecessor points, so a bus that called at n
    stops takes about log2(n) rounds.
    """
    start = rides.select(*ROUTE, F.col("from_call_id").alias("call_id"), F.col("from_stop").alias("bus_stop_code"), F.col("departed_at").alias("arrived_at"))
    end = rides.select(*ROUTE, F.col("to_call_id").alias("call_id"), F.col("to_stop").alias("bus_stop_code"), "arrived_at")
    calls = start.union(end).distinct()
    nearest = F.min_by("from_call_id", F.struct(-F.col("position"), "from_call_id")).alias("before")
    before = rides.join(stop_positions(routes).withColumnRenamed("bus_stop_code", "from_stop"), [*ROUTE, "from_stop"]).groupBy(
        "direction", F.col("to_call_id").alias("call_id")).agg(nearest)
    calls = checkpointed(calls.join(before, ["direction", "call_id"], "left").withColumn("bus_id", F.coalesce("before", "call_id")).drop("before"))
    pointers = calls.select("direction", "call_id", "bus_id")
    while True:
        onward = pointers.select("direction", F.col("call_id").alias("bus_id"), F.col("bus_id").alias("next"))
        moved = checkpointed(pointers.join(onward, ["direction", "bus_id"]))
        pointers = moved.select("direction", "call_id", F.col("next").alias("bus_id"))
        if moved.where("next <> bus_id").isEmpty():
            break
    first = calls.select("direction", F.col("call_id").alias("bus_id"), F.col("arrived_at").alias("started_at"))
    return calls.drop("bus_id").join(pointers, ["direction", "call_id"]).join(first, ["direction", "bus_id"]).select(
        *ROUTE, "call_id", "bus_stop_code", "arrived_at", "bus_id",
        exact_minutes(micros_between("arrived_at", "started_at")).alias("minutes_from_start"))


def find_bunching_spots(buses: DataFrame, routes: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per stop of a route: buses passing, and pairs of them that are bunched, form a bunch or draw apart there.

    ``buses`` come from ``follow_buses``.  A pair matters only if it is bunched somewhere, so
    pairs are first looked for among buses that pass a stop in the same or the next slice of
    time; only these are then followed along the stops they share.
    """
    near = int(settings.bunched_minutes * 60_000_000)
    stop = [*ROUTE, "bus_stop_code"]
    passes = checkpointed(buses.groupBy(*stop, "bus_id").agg(F.min("arrived_at").alias("at")))
    slices = passes.withColumn("slice", F.floor(F.unix_micros("at") / F.lit(near)))
    other = slices.withColumn("slice", F.explode(F.array(F.col("slice") - 1, "slice", F.col("slice") + 1))).withColumnsRenamed(
        {"bus_id": "other_id", "at": "other_at"})
    close = F.abs(micros_between("at", "other_at")) <= near
    pairs = slices.join(other, [*stop, "slice"]).where((F.col("bus_id") < F.col("other_id")) & close).select(*ROUTE, "bus_id", "other_id").distinct()
    shared = (
        pairs.join(passes, [*ROUTE, "bus_id"])
        .join(passes.withColumnsRenamed({"bus_id": "other_id", "at": "other_at"}), [*stop, "other_id"])
        .join(stop_positions(routes), stop)
        .withColumn("bunched", close)
    )
    earlier = Window.partitionBy(*ROUTE, "bus_id", "other_id").orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    was = F.min_by("bunched", F.struct(-F.col("position"), "bus_stop_code")).over(earlier)
    along = shared.withColumn("was_bunched", was).groupBy(*stop).agg(
        F.count_if("bunched").alias("n_bunched"),
        F.count_if(F.col("bunched") & ~F.col("was_bunched")).alias("n_formed"),
        F.count_if(~F.col("bunched") & F.col("was_bunched")).alias("n_dissolved"))
    return passes.groupBy(*stop).agg(F.count("*").alias("n_buses")).join(along, stop, "left").na.fill(0, ["n_bunched", "n_formed", "n_dissolved"])


def trace_ghosts(arrivals: DataFrame, observations: DataFrame, calls: DataFrame, routes: DataFrame) -> DataFrame:
    """Whether each vanished bus still turned up further along its route.

    ``verdict`` is ``timetable_only`` for a bus that never had a position, ``passed`` if the
    same bus later arrived at a stop beyond this one, and ``lost`` otherwise.  ``last_stop`` is
    where the same bus arrived last, if anywhere.
    """
    seen = checkpointed(sightings(arrivals, observations))
    vanished = calls.where("outcome = 'vanished'").select("call_id", "service_no", "bus_stop_code", "last_seen_at")
    arrived = calls.where("outcome = 'arrived' and arrived_at is not null").select("call_id", "arrived_at")
    ghosts = seen.join(vanished.select("call_id", "last_seen_at"), "call_id")
    others = seen.join(arrived, "call_id").withColumnsRenamed({"call_id": "other_id", "bus_stop_code": "other_stop"})
    same = (
        ghosts.join(others, ["polled_at", "service_no", "latitude", "longitude"]).where("bus_stop_code <> other_stop")
        .select("call_id", "service_no", "bus_stop_code", "last_seen_at", "other_id", "other_stop", "arrived_at").distinct()
    )
    positions = stop_positions(routes)
    here = positions.withColumnRenamed("position", "here")
    there = positions.withColumnsRenamed({"bus_stop_code": "other_stop", "position": "there"})
    beyond = here.join(there, ROUTE).where("here < there").select("service_no", "bus_stop_code", "other_stop").distinct().withColumn("beyond", F.lit(True))
    met = same.join(beyond, ["service_no", "bus_stop_code", "other_stop"], "left").groupBy("call_id").agg(
        F.bool_or(F.coalesce("beyond", F.lit(False)) & (F.col("arrived_at") > F.col("last_seen_at"))).alias("passed"),
        F.min_by("other_stop", F.struct(-F.unix_micros("arrived_at"), "other_id")).alias("last_stop"))
    placed = ghosts.select("call_id").distinct().withColumn("placed", F.lit(True))
    verdict = F.when(F.col("placed").isNull(), "timetable_only").when(F.col("passed"), "passed").otherwise("lost")
    return vanished.join(placed, "call_id", "left").join(met, "call_id", "left").select(
        "call_id", "service_no", "bus_stop_code", "last_seen_at", verdict.alias("verdict"), "last_stop")
