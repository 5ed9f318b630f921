"""Data-quality checks and operational health of the snapshot log.

Each check returns its violating rows (an empty result passes); the report
turns them into one pass / warn / error line per declared test.  Counting is
always a distributed aggregate; no check brings rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.columns import exact_minutes, micros_between, utc_text
from kerbside.functions.schemas import SERVICES_PROBE, SLOT_FIELDS
from kerbside.operators import chunked
from kerbside.operators.network import valid_leg
from kerbside.sources.landing import response_is_valid
from kerbside.settings import DEFAULT_SETTINGS, Settings


def _as_text(df: DataFrame, c: str) -> F.Column:
    if isinstance(df.schema[c].dataType, T.TimestampType):
        return utc_text(c)
    return F.col(c).cast("string")


def check_unique(df: DataFrame, keys: list[str], relation: str) -> DataFrame:
    """Key values held by more than one row; rows with any NULL key part are exempt."""
    complete = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        complete = complete & F.col(k).isNotNull()
    present = df.where(complete)
    return (
        present.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.lit(relation).alias("relation"),
            F.concat_ws("|", *[_as_text(df, k) for k in keys]).alias("key_text"),
            "n_rows",
        )
    )


def check_not_null(df: DataFrame, columns: list[str], relation: str) -> DataFrame:
    """NULL counts of each listed column, one row per column, in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_nulls")) for c in columns
    ]))
    return counts.select(stacked).select(F.lit(relation).alias("relation"), "column_name", "n_nulls")


def check_accepted_values(df: DataFrame, column: str, values: list, relation: str) -> DataFrame:
    """Values outside the domain with their row counts; NULLs are ignored."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "n_rows",
        )
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (exact match)."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_route_stop_orphans(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Route stops missing from the stop list (a warning)."""
    return check_relationships(routes, "bus_stop_code", stops, "bus_stop_code").select(
        "service_no", "direction", "stop_sequence", "bus_stop_code"
    )


def check_leg_order(legs: DataFrame) -> DataFrame:
    """Journey legs whose service misses a stop, or that alight at or before boarding."""
    return legs.where(~valid_leg()).select(
        "trip", "route", "leg", "service_no", "direction", "board_stop", "alight_stop",
        "board_sequence", "alight_sequence",
    )


# Declared unique grains, not-null columns and domains of the derived relations.
UNIQUE_KEYS = {
    "flatten_arrivals": ["polled_at", "bus_stop_code", "service_no", "slot"],
    "stage_stops": ["bus_stop_code"],
    "stage_routes": ["service_no", "direction", "stop_sequence"],
    "stage_services": ["service_no", "direction"],
    "pivot_polls": ["bus_stop_code", "service_no", "polled_at"],
    "track_observations": ["call_id", "polled_at"],
    "dim_stops": ["bus_stop_code"],
}
NOT_NULL = {
    "flatten_arrivals": ["polled_at", "bus_stop_code", "service_no", "estimated_arrival", "is_monitored"],
    "stage_stops": ["bus_stop_code"],
    "stage_routes": ["bus_stop_code"],
    "track_observations": ["call_id"],
    "dim_stops": ["bus_stop_code"],
    "dim_routes": ["service_no"],
}
ACCEPTED = [
    ("flatten_arrivals", "slot", [1, 2, 3]),
    ("journey_legs", "trip", ["to_work", "to_home"]),
    ("journey_legs", "route", ["A", "B"]),
]


def unique_keys_report(relations: dict[str, DataFrame]) -> DataFrame:
    parts = [check_unique(relations[r], keys, r) for r, keys in UNIQUE_KEYS.items()]
    return _union(parts)


def not_null_report(relations: dict[str, DataFrame]) -> DataFrame:
    parts = [check_not_null(relations[r], cols, r) for r, cols in NOT_NULL.items()]
    return _union(parts)


def accepted_values_report(relations: dict[str, DataFrame]) -> DataFrame:
    parts = [check_accepted_values(relations[r], c, v, r) for r, c, v in ACCEPTED]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(relations: dict[str, DataFrame]) -> DataFrame:
    """One line per declared test: failure count and 'pass', 'warn' or 'error'.

    ``relations`` maps relation names (as in ``UNIQUE_KEYS`` and friends) to DataFrames.
    Every check is an aggregate producing one row, so the 22 lines union cheaply.
    """
    lines = []
    for r, keys in UNIQUE_KEYS.items():
        lines.append(_count_line(check_unique(relations[r], keys, r), f"unique:{r}"))
    for r, cols in NOT_NULL.items():
        nn = check_not_null(relations[r], cols, r)
        lines.append(nn.select(
            F.concat(F.lit(f"not_null:{r}."), F.col("column_name")).alias("check_name"),
            F.col("n_nulls").alias("n_failures"),
        ))
    for r, c, values in ACCEPTED:
        bad = check_accepted_values(relations[r], c, values, r)
        lines.append(_count_line(bad, f"accepted_values:{r}.{c}"))
    lines.append(_count_line(
        check_route_stop_orphans(relations["stage_routes"], relations["stage_stops"]),
        "relationships:stage_routes.bus_stop_code",
    ))
    lines.append(_count_line(check_leg_order(relations["journey_legs"]), "leg_order:journey_legs"))
    report = _union(lines)
    status = (
        F.when(F.col("n_failures") == 0, F.lit("pass"))
        .when(F.col("check_name").startswith("relationships:"), F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return report.select("check_name", F.col("n_failures").cast("long").alias("n_failures"), status.alias("status"))


def _count_line(failures: DataFrame, name: str) -> DataFrame:
    return failures.agg(F.count(F.lit(1)).alias("n_failures")).select(F.lit(name).alias("check_name"), "n_failures")


def poll_gaps(snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per stop: polls, share within the on-time gap of the previous poll, longest gap."""
    polls = snapshots.select("bus_stop_code", "polled_at").distinct()
    if settings.window_chunk_us:
        polls = chunked.deal(polls, ["bus_stop_code"], "polled_at", settings.window_chunk_us)
        prev = chunked.neighbours(polls, ["bus_stop_code"], ["polled_at"], {"_prev": "polled_at"}, {})
    else:
        w = Window.partitionBy("bus_stop_code").orderBy("polled_at")
        prev = polls.select("*", F.lag("polled_at").over(w).alias("_prev"))
    gaps = prev.select("bus_stop_code", micros_between("polled_at", "_prev").alias("gap"))
    return gaps.groupBy("bus_stop_code").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.avg(F.when(F.col("gap").isNotNull(), (F.col("gap") <= F.lit(settings.on_time_gap_us)).cast("double"))).alias(
            "on_time_share"
        ),
        exact_minutes(F.max("gap")).alias("longest_gap_minutes"),
    )


def snapshot_completeness(landing: DataFrame) -> DataFrame:
    """Per poll run: stops attempted, captured with a valid answer, and missing."""
    per_stop = landing.groupBy("polled_at", "bus_stop_code").agg(
        F.bool_or(F.coalesce(response_is_valid(), F.lit(False))).alias("_ok")
    )
    runs = per_stop.groupBy("polled_at").agg(
        F.count(F.lit(1)).alias("n_attempted"),
        F.count_if("_ok").alias("n_captured"),
        F.array_sort(F.collect_list(F.when(~F.col("_ok"), F.col("bus_stop_code")))).alias("missing_stops"),
    )
    return runs.select(
        "polled_at", "n_attempted", "n_captured", "missing_stops",
        (F.size("missing_stops") == 0).alias("is_complete"),
    )


def check_freshness_volume(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS, as_of=None
) -> DataFrame:
    """Per stop: age of the newest poll at ``as_of`` and polls against the expected cadence.

    ``as_of`` defaults to the newest poll of the log (never the wall clock), so a rerun
    over the same log gives the same answer; pass an instant to measure staleness now.
    """
    as_of = snapshots.select(F.max("polled_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    per_stop = snapshots.groupBy("bus_stop_code").agg(
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("newest_polled_at"),
        F.count_distinct("polled_at").alias("n_polls"),
    )
    expected = F.call_function(
        "div", micros_between("newest_polled_at", "first_polled_at"), F.lit(settings.cadence_us)
    ) + F.lit(1)
    return per_stop.select(
        "bus_stop_code", "first_polled_at", "newest_polled_at",
        exact_minutes(micros_between(as_of, "newest_polled_at")).alias("age_minutes"),
        "n_polls",
        expected.cast("long").alias("expected_polls"),
        (F.col("n_polls") / expected).alias("volume_ratio"),
    )


def reconcile_predictions(snapshots: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Staged rows per snapshot against an independent count of non-empty slots.

    The independent count reads each service entry as raw JSON text and probes its
    three ETA paths, so it does not share the staging parser.
    """
    entries = F.from_json("payload", SERVICES_PROBE)["Services"]

    def present(entry):
        n = F.lit(0)
        for name in SLOT_FIELDS:
            eta = F.get_json_object(entry, f"$.{name}.EstimatedArrival")
            n = n + F.when(eta.isNotNull() & (F.trim(eta) != F.lit("")), F.lit(1)).otherwise(F.lit(0))
        return n

    raw = snapshots.select(
        "bus_stop_code", "polled_at",
        F.coalesce(F.aggregate(entries, F.lit(0), lambda acc, e: acc + present(e)), F.lit(0)).cast("long").alias("n_raw"),
    )
    staged = arrivals.groupBy("bus_stop_code", "polled_at").agg(F.count(F.lit(1)).alias("n_staged"))
    joined = raw.join(staged, ["bus_stop_code", "polled_at"], "full_outer")
    return joined.select(
        "polled_at", "bus_stop_code",
        F.coalesce("n_raw", F.lit(0)).cast("long").alias("n_raw"),
        F.coalesce("n_staged", F.lit(0)).cast("long").alias("n_staged"),
        (F.coalesce("n_raw", F.lit(0)) == F.coalesce("n_staged", F.lit(0))).alias("matches"),
    )
