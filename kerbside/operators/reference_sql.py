"""Plain-SQL statements of what several queries return, for checking them.

Each ``<name>.sql`` file beside the operator modules is DuckDB SQL over views
named like the stored tables (``bus_snapshots``, ``reference_records`` ...) and
like the relations it builds on; ``reference_sql`` prefixes the relations a
statement reads as common table expressions, so every statement runs alone.
"""

from __future__ import annotations

from importlib import resources

# The derived relations each statement reads, in dependency order.
DEPENDS = {
    "flatten_arrivals": [],
    "stage_stops": [],
    "stage_routes": [],
    "stage_services": [],
    "pivot_polls": ["flatten_arrivals"],
    "align_polls": ["pivot_polls"],
    "sessionize_polls": ["align_polls"],
    "track_observations": ["sessionize_polls"],
    "bus_calls": ["track_observations"],
    "score_predictions": ["track_observations", "bus_calls"],
    "eta_error_profile": ["score_predictions"],
    "headways": ["bus_calls"],
    "stop_directions": ["stage_routes"],
    "headways_vs_schedule": ["headways", "stop_directions", "stage_services"],
    "outcome_rates": ["bus_calls"],
    "gps_coverage": ["flatten_arrivals"],
    "bunching": ["headways_vs_schedule"],
    "reliability_ranking": ["headways_vs_schedule"],
    "dim_stops": ["stage_stops", "stage_routes", "flatten_arrivals"],
    "dim_routes": ["stage_stops", "stage_routes", "stage_services"],
    "journey_legs": ["dim_routes"],
    "journey_totals": ["journey_legs"],
    "commute_wait_report": ["headways_vs_schedule"],
    "check_leg_order": ["journey_legs"],
    "check_route_stop_orphans": ["stage_stops", "stage_routes"],
    "poll_gaps": [],
    "check_freshness_volume": [],
    "ghost_bus_hotspots": ["bus_calls"],
    "crowding_profile": ["flatten_arrivals"],
    "fleet_profile": ["flatten_arrivals"],
    "eta_revision_per_call": ["track_observations"],
    "service_daily_reliability": ["bus_calls", "headways_vs_schedule"],
    "stop_reliability_scorecard": ["bus_calls", "score_predictions", "headways_vs_schedule", "flatten_arrivals"],
    "read_poll_responses": [],
    "rejected_responses": [],
    "route_listing": ["stage_stops", "stage_routes"],
    "direct_services": ["stage_routes"],
    "search_stops": ["stage_stops"],
    "read_dataset_pages": [],
    "append_snapshots": [],
    "ingest_poll_runs": [],
    "replace_reference": ["read_dataset_pages"],
    "load_reference_datasets": ["read_dataset_pages", "replace_reference"],
    "check_unique_keys": ["stage_stops", "stage_routes", "stage_services", "flatten_arrivals", "pivot_polls",
                          "track_observations", "dim_stops"],
    "check_not_null": ["stage_stops", "stage_routes", "stage_services", "flatten_arrivals", "track_observations",
                       "dim_stops", "dim_routes"],
    "check_accepted_values": ["flatten_arrivals", "journey_legs"],
    "quality_report": ["check_unique_keys", "check_not_null", "check_accepted_values", "check_route_stop_orphans",
                       "check_leg_order"],
    "snapshot_completeness": [],
    "reconcile_predictions": ["flatten_arrivals"],
    "answer_lookups": ["route_listing", "direct_services", "search_stops"],
    "one_transfer_connections": ["stage_routes"],
    "reference_changes": ["read_dataset_pages"],
    "excess_wait_time": ["headways_vs_schedule"],
    "build_reliability_tables": ["flatten_arrivals", "stage_stops", "stage_routes", "stage_services", "pivot_polls",
                                 "track_observations", "bus_calls", "score_predictions", "headways_vs_schedule",
                                 "dim_stops", "dim_routes", "journey_legs"],
}

# Queries whose answer is another statement evaluated over the snapshot log after the
# landed responses are appended (the append_snapshots statement).
OVER_APPENDED_LOG = {
    "refresh_incremental": "bus_calls",
    "stream_call_outcomes": "bus_calls",
    "stream_staged_arrivals": "flatten_arrivals",
    "stream_snapshots": "append_snapshots",
}


def _text(name: str, log: str = "bus_snapshots") -> str:
    text = resources.files("kerbside.operators").joinpath("sql", f"{name}.sql").read_text().strip().rstrip(";")
    return text if log == "bus_snapshots" else text.replace("bus_snapshots", log)


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS[name]:
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)
    return seen


# Relations whose statement carries working columns beyond the query's own.
PROJECT = {
    "align_polls": ["bus_stop_code", "service_no", "polled_at", "cost_0", "cost_1", "cost_2", "shift"],
    "sessionize_polls": [
        "bus_stop_code", "service_no", "polled_at", "shift", "is_new_session", "session_no", "next_poll_in_session",
    ],
}


def reference_sql(name: str) -> str:
    """The full statement for ``name``, with the relations it reads inlined."""
    if name in OVER_APPENDED_LOG:
        target = OVER_APPENDED_LOG[name]
        if target == "append_snapshots":
            return _text("append_snapshots")
        return _compose(target, log="appended_log", prefix=[("appended_log", _text("append_snapshots"))])
    return _compose(name)


def _compose(name: str, log: str = "bus_snapshots", prefix: list[tuple[str, str]] | None = None) -> str:
    deps = _closure(name, [])
    body = _text(name, log)
    if name in PROJECT:
        body = f"SELECT {', '.join(PROJECT[name])} FROM (\n{body}\n) q"
    parts = list(prefix or []) + [(d, _text(d, log)) for d in deps]
    if not parts:
        return body
    ctes = ",\n".join(f"{d} AS (\n{text}\n)" for d, text in parts)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) result"


def available() -> list[str]:
    files = [n for n in DEPENDS if resources.files("kerbside.operators").joinpath("sql", f"{n}.sql").is_file()]
    return files + list(OVER_APPENDED_LOG)


def all_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in available()}
