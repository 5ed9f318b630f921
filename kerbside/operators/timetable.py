"""The day's first and last buses against the timetable.

A service day starts at 03:00 local time and is named by the date it starts on, so a last bus
after midnight belongs to the evening before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import MICROS_PER_DAY, exact_minutes, micros_between
from kerbside.functions.schemas import BUS_ROUTE_RECORD
from kerbside.settings import DEFAULT_SETTINGS, Settings

DAY_START_MINUTES = 180
NEAR_US = 7 * 60_000_000


def service_day(ts: str | Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Number of the service day (from 1970-01-01) that an instant belongs to."""
    shift = settings.local_offset_us - DAY_START_MINUTES * 60_000_000
    return F.floor((F.unix_micros(ts) + F.lit(shift)) / F.lit(MICROS_PER_DAY)).cast("int")


def first_last_times(reference: DataFrame) -> DataFrame:
    """Per service, stop, kind of day (``WD``, ``SAT``, ``SUN``) and ``which``: minutes after midnight of the service day's date."""
    r = reference.where("dataset = 'BusRoutes'").select(F.from_json("payload", BUS_ROUTE_RECORD).alias("r"))
    times = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(which.lower()).alias("which"), F.trim(F.col(f"r.{kind}_{which}Bus")).alias("hhmm"))
        for kind in ("WD", "SAT", "SUN") for which in ("First", "Last")]))
    listed = r.select(F.col("r.ServiceNo").alias("service_no"), F.col("r.BusStopCode").alias("bus_stop_code"), times.alias("t"))
    clock = F.substring("t.hhmm", 1, 2).try_cast("int") * 60 + F.substring("t.hhmm", 3, 2).try_cast("int")
    minute = F.when(clock < DAY_START_MINUTES, clock + 1440).otherwise(clock)
    listed = listed.where(F.col("t.hhmm").rlike("^([01][0-9]|2[0-4])[0-5][0-9]$")).select("service_no", "bus_stop_code", "t.kind", "t.which", minute.alias("minute"))
    return listed.groupBy("service_no", "bus_stop_code", "kind", "which").agg(
        F.when(F.col("which") == "first", F.min("minute")).otherwise(F.max("minute")).alias("minute"))


def check_first_last_buses(snapshots: DataFrame, reference: DataFrame, calls: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each stop's first and last bus per service and day: when it was due, when it came, and how late.

    Only times around which the stop was polled count: within seven minutes before and after.
    A night's last bus often stays in the predictions until polling ends, so calls of unknown
    outcome count as buses; vanished ones don't.
    """
    polls = snapshots.select("bus_stop_code", "polled_at").distinct()
    days = polls.select("bus_stop_code", service_day("polled_at", settings).alias("day")).distinct()
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day"))
    kind = F.when(F.weekday(date) < 5, "WD").when(F.weekday(date) == 5, "SAT").otherwise("SUN")
    due = F.timestamp_micros(F.col("day").cast("long") * MICROS_PER_DAY + F.col("minute").cast("long") * 60_000_000 - settings.local_offset_us)
    planned = days.withColumn("kind", kind).join(first_last_times(reference), ["bus_stop_code", "kind"]).select(
        "bus_stop_code", "service_no", "day", "which", due.alias("scheduled_at"))
    # polls near a due time lie in its own slice of time or in one beside it
    slice_of = lambda ts: F.floor(F.unix_micros(ts) / F.lit(NEAR_US))
    at = planned.select("bus_stop_code", "scheduled_at").distinct().withColumn(
        "slice", F.explode(F.sequence(slice_of("scheduled_at") - 1, slice_of("scheduled_at") + 1)))
    off = micros_between("polled_at", "scheduled_at")
    polled = at.join(polls.withColumn("slice", slice_of("polled_at")), ["bus_stop_code", "slice"]).groupBy("bus_stop_code", "scheduled_at").agg(
        F.bool_or(off.between(-NEAR_US, 0)).alias("before"), F.bool_or(off.between(0, NEAR_US)).alias("after")).where("before and after")
    came = calls.where("outcome <> 'vanished'").groupBy("bus_stop_code", "service_no", service_day("last_eta", settings).alias("day")).agg(
        F.min("last_eta").alias("first_eta"), F.max("last_eta").alias("final_eta"))
    bus_at = F.when(F.col("which") == "first", F.col("first_eta")).otherwise(F.col("final_eta"))
    return planned.join(polled, ["bus_stop_code", "scheduled_at"], "left_semi").join(came, ["bus_stop_code", "service_no", "day"], "left").select(
        "bus_stop_code", "service_no", date.alias("service_date"), "which", "scheduled_at", bus_at.alias("bus_at"),
        exact_minutes(micros_between(bus_at, "scheduled_at")).alias("minutes_late"))
