"""Column expressions shared by the operators.

All of them are built from Spark's own functions so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.settings import DEFAULT_SETTINGS, HORIZONS, LAST_HORIZON, OTHER_PERIOD, PERIODS, Settings

MICROS_PER_DAY = 86_400 * 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two instants in microseconds (sub-second digits kept)."""
    return F.unix_micros(col(later)) - F.unix_micros(col(earlier))


def tenths_of_minute(micros: str | Column) -> Column:
    """Microseconds as minutes rounded to 0.1, halves away from zero, as DECIMAL(12,1).

    Integer arithmetic only: |us| + 3 s, integer-divided by 6 s, keeps the sign.
    """
    us = col(micros)
    tenths = F.call_function("div", F.abs(us) + F.lit(3_000_000), F.lit(6_000_000))
    signed = F.when(us < 0, -tenths).otherwise(tenths)
    return (signed.cast("decimal(12,0)") / F.lit(10)).cast("decimal(12,1)")


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in minutes, rounded to 0.1 half away from zero."""
    return tenths_of_minute(micros_between(later, earlier))


def exact_minutes(micros: str | Column) -> Column:
    """Microseconds as unrounded minutes (double)."""
    return col(micros) / F.lit(60_000_000.0)


def wall_clock(ts: str | Column, offset_us: int) -> Column:
    """The instant as TIMESTAMP_NTZ wall-clock time at a fixed offset from UTC.

    Built from epoch microseconds, so the result does not depend on the session time zone.
    """
    us = F.unix_micros(col(ts)) + F.lit(offset_us)
    days = F.floor(us / F.lit(MICROS_PER_DAY)).cast("int")
    rest = F.pmod(us, F.lit(MICROS_PER_DAY))
    midnight = F.date_add(F.lit("1970-01-01").cast("date"), days).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (rest / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def local_wall_clock(ts: str | Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The instant as local wall-clock time (TIMESTAMP_NTZ)."""
    return wall_clock(ts, settings.local_offset_us)


def local_micros_of_day(ts: str | Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Microseconds since local midnight."""
    return F.pmod(F.unix_micros(col(ts)) + F.lit(settings.local_offset_us), F.lit(MICROS_PER_DAY))


def local_date(ts: str | Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Local calendar date of an instant."""
    days = F.floor((F.unix_micros(col(ts)) + F.lit(settings.local_offset_us)) / F.lit(MICROS_PER_DAY))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def local_hour(ts: str | Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Local hour of day, 0-23."""
    return F.call_function("div", local_micros_of_day(ts, settings), F.lit(3_600_000_000)).cast("int")


def iso_weekday(ts: str | Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """ISO weekday (1 = Monday .. 7 = Sunday) of the local date."""
    return F.weekday(local_date(ts, settings)) + F.lit(1)


def _hms_micros(hms: str) -> int:
    h, m, s = (int(p) for p in hms.split(":"))
    return ((h * 60 + m) * 60 + s) * 1_000_000


def period_of(ts: str | Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Timetable period of an instant from its local time of day (bounds inclusive)."""
    tod = local_micros_of_day(ts, settings)
    expr = None
    for name, start, end in PERIODS:
        cond = tod.between(_hms_micros(start), _hms_micros(end))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_PERIOD))


def period_value(period: str | Column, values: dict[str, Column]) -> Column:
    """Pick one of four per-period columns by period name."""
    p = col(period)
    expr = None
    for name, value in values.items():
        expr = F.when(p == F.lit(name), value) if expr is None else expr.when(p == F.lit(name), value)
    return expr


def horizon_of(minutes_away: str | Column) -> Column:
    """Horizon bucket of a rounded minutes-away value; upper bounds exclusive."""
    m = col(minutes_away)
    expr = None
    for name, upper in HORIZONS:
        cond = m < F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LAST_HORIZON))


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; any other text is kept as is."""
    return F.nullif(col(c), F.lit(""))


def freq_bounds(text: str | Column) -> tuple[Column, Column]:
    """Timetable frequency text ('07-12', '8', '8-', '-12', '-', '00-00', '') as (min, max) minutes.

    '', '-', '00-00' and NULL give (NULL, NULL).  The minimum is the part before the
    first hyphen and the maximum the part after it, falling back to the first part.
    Bounds are never reordered.
    """
    runs = ~col(text).isin("", "-", "00-00")
    ends = F.transform(F.split(F.when(runs, col(text)), "-"), lambda end: F.when(end != "", end.cast("int")))
    return F.get(ends, F.lit(0)), F.coalesce(F.get(ends, F.lit(1)), F.get(ends, F.lit(0)))


def key_text(*parts: str | Column) -> Column:
    """Key parts as text joined by '|'; timestamps as yyyy-MM-dd HH:mm:ss.SSSSSS in UTC."""
    return F.concat_ws("|", *[col(p) for p in parts])


def utc_text(ts: str | Column) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss.SSSSSS' UTC text, independent of the session zone."""
    return F.date_format(wall_clock(ts, 0), "yyyy-MM-dd HH:mm:ss.SSSSSS")
