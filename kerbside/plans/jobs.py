"""Runnable jobs: each takes a Spark session and the folder holding the stored
tables, and returns the result as a DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in ``kerbside.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kerbside.operators import staging, tracking
from kerbside.operators import approximate, buses, commutes, fastest, lookups, models, network, profiles, quality, reachability, reliability, timetable, trips
from kerbside.plans import build, incremental, ingest, refresh
from kerbside.plans.chain import ReliabilityChain
from kerbside.sources import journeys, landing, reference, reference_history, storage
from kerbside.sources.tables import read_table, table_path
from kerbside.sources.versions import Version

ALIGN_COLUMNS = ["bus_stop_code", "service_no", "polled_at", "cost_0", "cost_1", "cost_2", "shift"]
SESSION_COLUMNS = [
    "bus_stop_code", "service_no", "polled_at", "shift", "is_new_session", "session_no", "next_poll_in_session",
]
POLL_COLUMNS = tracking.POLL_COLUMNS


def _chain(spark: SparkSession, root: str) -> ReliabilityChain:
    return ReliabilityChain.from_tables(spark, root)


def flatten_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).arrivals


def stage_stops(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).stops


def stage_routes(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).routes


def stage_services(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).services


def pivot_polls(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).polls.select(*POLL_COLUMNS)


def align_polls(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).aligned.select(*ALIGN_COLUMNS)


def sessionize_polls(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).sessions.select(*SESSION_COLUMNS)


def track_observations(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).observations


def bus_calls(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).calls


def score_predictions(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).predictions


def eta_error_profile(spark: SparkSession, root: str) -> DataFrame:
    return reliability.eta_error_profile(_chain(spark, root).predictions)


def headways(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).headways


def stop_directions(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).directions


def headways_vs_schedule(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).schedule


def _rides(spark: SparkSession, root: str) -> tuple[DataFrame, ReliabilityChain]:
    """Single rides between polled stops, and the chain over the log that polls whole routes."""
    c = ReliabilityChain(read_table(spark, root, "route_snapshots"), read_table(spark, root, "reference_records"))
    observations = storage.checkpointed(c.observations)
    return trips.service_trip_times(c.arrivals, observations, reliability.bus_calls(observations, c.settings), c.routes), c


def service_trip_times(spark: SparkSession, root: str) -> DataFrame:
    """Ride times between polled stops."""
    return _rides(spark, root)[0]


def compare_commute_routes(spark: SparkSession, root: str) -> DataFrame:
    """Each commuter's alternative routes, replayed on the buses that really ran."""
    rides, c = _rides(spark, root)
    lines = journeys.journey_lines(read_table(spark, root, "journey_files"), c.routes)
    return commutes.compare_commute_routes(lines, rides, c.snapshots, c.settings)


def find_fastest_commutes(spark: SparkSession, root: str) -> DataFrame:
    """How soon each commuter could have got there on the buses that really ran."""
    rides, c = _rides(spark, root)
    lines = journeys.journey_lines(read_table(spark, root, "journey_files"), c.routes)
    return fastest.find_fastest_commutes(lines, rides, c.snapshots, c.settings)


def delay_build_up(spark: SparkSession, root: str) -> DataFrame:
    """Where along its route each service loses time."""
    rides, c = _rides(spark, root)
    return commutes.delay_build_up(rides, c.routes, c.snapshots, c.settings)


def follow_buses(spark: SparkSession, root: str) -> DataFrame:
    """Each bus of the log that polls whole routes, from its first stop on."""
    rides, c = _rides(spark, root)
    return buses.follow_buses(storage.checkpointed(rides), c.routes)


def find_bunching_spots(spark: SparkSession, root: str) -> DataFrame:
    """Where along their routes buses catch up with each other, and where they draw apart."""
    rides, c = _rides(spark, root)
    return buses.find_bunching_spots(buses.follow_buses(storage.checkpointed(rides), c.routes), c.routes, c.settings)


def trace_ghosts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each bus that vanished at one stop turned up further along its route."""
    c = ReliabilityChain(read_table(spark, root, "route_snapshots"), read_table(spark, root, "reference_records"))
    observations = storage.checkpointed(c.observations)
    calls = storage.checkpointed(reliability.bus_calls(observations, c.settings))
    return buses.trace_ghosts(c.arrivals, observations, calls, c.routes)


def check_first_last_buses(spark: SparkSession, root: str) -> DataFrame:
    """Whether the day's first and last bus came at each polled stop, and how late."""
    c = _chain(spark, root)
    return timetable.check_first_last_buses(c.snapshots, c.reference, c.calls, c.settings)


def keep_reference_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the stored and the newly downloaded network records, with the time it held."""
    return reference_history.keep_reference_history(
        spark, read_table(spark, root, "reference_records"), read_table(spark, root, "reference_pages"),
        f"{storage.new_run_dir(spark, 'reference_history')}/table")


def outcome_rates(spark: SparkSession, root: str) -> DataFrame:
    return reliability.outcome_rates(_chain(spark, root).calls)


def gps_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reliability.gps_coverage(_chain(spark, root).arrivals)


def bunching(spark: SparkSession, root: str) -> DataFrame:
    return reliability.bunching(_chain(spark, root).schedule)


def reliability_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reliability.reliability_ranking(_chain(spark, root).schedule, 10)


def dim_stops(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    # One timestamp comes back, so only recent snapshots are read and parsed.  A calendar day can be shorter than
    # the 24 hours that count as recent, hence two.
    newest = c.snapshots.agg(F.max("polled_at")).first()[0]
    if newest is None:
        return c.dim_stops
    recent = c.snapshots.where(F.col("polled_at") > F.lit(newest) - F.expr("interval 2 days"))
    return network.dim_stops(c.stops, c.routes, staging.flatten_arrivals(recent), c.snapshots, as_of=newest)


def dim_routes(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).dim_routes


def journey_legs(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).journey_legs


def journey_totals(spark: SparkSession, root: str) -> DataFrame:
    return network.journey_totals(_chain(spark, root).journey_legs)


def commute_wait_report(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return network.commute_wait_report(c.journeys_input, c.schedule)


# lookups


def _lookups(spark: SparkSession, root: str):
    c = _chain(spark, root)
    return read_table(spark, root, "lookup_requests"), c


def route_listing(spark: SparkSession, root: str) -> DataFrame:
    req, c = _lookups(spark, root)
    return lookups.route_listing(req, c.routes, c.stops)


def direct_services(spark: SparkSession, root: str) -> DataFrame:
    req, c = _lookups(spark, root)
    return lookups.direct_services(req, c.routes)


def search_stops(spark: SparkSession, root: str) -> DataFrame:
    req, c = _lookups(spark, root)
    return lookups.search_stops(req, c.stops)


def answer_lookups(spark: SparkSession, root: str) -> DataFrame:
    req, c = _lookups(spark, root)
    return lookups.answer_lookups(
        req,
        lookups.route_listing(req, c.routes, c.stops),
        lookups.direct_services(req, c.routes),
        lookups.search_stops(req, c.stops),
    )


def one_transfer_connections(spark: SparkSession, root: str) -> DataFrame:
    req, c = _lookups(spark, root)
    return lookups.one_transfer_connections(req, c.routes)


def stop_reachability_hops(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return reachability.stop_reachability_hops(c.snapshots.select("bus_stop_code"), c.routes)


# quality


def _quality_relations(c: ReliabilityChain) -> dict[str, DataFrame]:
    return {
        "flatten_arrivals": c.arrivals,
        "stage_stops": c.stops,
        "stage_routes": c.routes,
        "stage_services": c.services,
        "pivot_polls": c.polls,
        "track_observations": c.observations,
        "dim_stops": c.dim_stops,
        "dim_routes": c.dim_routes,
        "journey_legs": c.journey_legs,
    }


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_keys_report(_quality_relations(_chain(spark, root).persist_tracking()))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null_report(_quality_relations(_chain(spark, root).persist_tracking()))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return quality.accepted_values_report({"flatten_arrivals": c.arrivals, "journey_legs": c.journey_legs})


def check_route_stop_orphans(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return quality.check_route_stop_orphans(c.routes, c.stops)


def check_leg_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_leg_order(_chain(spark, root).journey_legs)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(_quality_relations(_chain(spark, root).persist_tracking()))


def poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.poll_gaps(read_table(spark, root, "bus_snapshots"))


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_completeness(read_table(spark, root, "poll_landing"))


def check_freshness_volume(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_freshness_volume(read_table(spark, root, "bus_snapshots"))


def reconcile_predictions(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root)
    return quality.reconcile_predictions(c.snapshots, c.arrivals)


# profiles and approximations


def service_daily_reliability(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root).persist_tracking()
    return profiles.service_daily_reliability(c.calls, c.schedule)


def stop_reliability_scorecard(spark: SparkSession, root: str) -> DataFrame:
    c = _chain(spark, root).persist_tracking()
    return profiles.stop_reliability_scorecard(c.calls, c.predictions, c.schedule, c.arrivals)


def vanish_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Vanished calls and the later call of the same session that looks like the same bus."""
    c = _chain(spark, root)
    return reliability.vanish_recovery(c.observations, c.calls, c.settings)


def ghost_bus_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return profiles.ghost_bus_hotspots(_chain(spark, root).calls)


def crowding_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.crowding_profile(_chain(spark, root).arrivals)


def fleet_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.fleet_profile(_chain(spark, root).arrivals)


def eta_revision_per_call(spark: SparkSession, root: str) -> DataFrame:
    return profiles.eta_revision_per_call(_chain(spark, root).observations)


def approx_eta_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_eta_error_quantiles(_chain(spark, root).predictions)


def approx_headway_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_headway_quantiles(_chain(spark, root).schedule)


def approx_daily_calls(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_daily_calls(_chain(spark, root).observations)


# landing and reference sources


def load_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed journey files; bad lines go to a quarantine table with their status."""
    files = read_table(spark, root, "journey_files")
    return journeys.load_journeys(files, _chain(spark, root).routes, storage.new_run_dir(spark, "load_journeys"))


def read_poll_responses(spark: SparkSession, root: str) -> DataFrame:
    return landing.read_poll_responses(read_table(spark, root, "poll_landing"))


def rejected_responses(spark: SparkSession, root: str) -> DataFrame:
    return landing.rejected_responses(read_table(spark, root, "poll_landing"))


def _log_over(spark: SparkSession, root: str, job: str) -> tuple[landing.SnapshotLog, str]:
    run = storage.new_run_dir(spark, job)
    return landing.SnapshotLog(spark, table_path(root, "bus_snapshots"), f"{run}/snapshot_deltas"), run


def append_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Append the valid landed responses to a snapshot log over the stored table, twice.

    The second append replays the same landing and must add nothing.
    """
    log, _ = _log_over(spark, root, "append_snapshots")
    valid = landing.read_poll_responses(read_table(spark, root, "poll_landing"))
    log.append(valid, "landing-1")
    log.append(valid, "landing-2")
    return log.read()


def ingest_poll_runs(spark: SparkSession, root: str) -> DataFrame:
    log, run = _log_over(spark, root, "ingest_poll_runs")
    return ingest.ingest_poll_runs(
        spark, read_table(spark, root, "poll_landing"), log, f"{run}/quarantine", "landing-1"
    ).report


def read_dataset_pages(spark: SparkSession, root: str) -> DataFrame:
    return reference.read_dataset_pages(read_table(spark, root, "reference_pages"))


def replace_reference(spark: SparkSession, root: str) -> DataFrame:
    table = reference.ReferenceTable(spark, f"{storage.new_run_dir(spark, 'replace_reference')}/reference")
    replaced = reference.replace_reference(
        read_table(spark, root, "reference_records"), read_table(spark, root, "reference_pages")
    )
    table.write_version(replaced)
    return table.read_current()


def load_reference_datasets(spark: SparkSession, root: str) -> DataFrame:
    table = reference.ReferenceTable(spark, f"{storage.new_run_dir(spark, 'load_reference')}/reference")
    return ingest.load_reference_datasets(
        spark, read_table(spark, root, "reference_records"), read_table(spark, root, "reference_pages"), table
    ).summary


def reference_changes(spark: SparkSession, root: str) -> DataFrame:
    return reference.reference_changes(
        read_table(spark, root, "reference_records"), read_table(spark, root, "reference_pages")
    )


def build_reliability_tables(spark: SparkSession, root: str) -> DataFrame:
    out = f"{storage.new_run_dir(spark, 'build_reliability_tables')}/tables"
    c = _chain(spark, root)
    return build.build_reliability_tables(spark, c.snapshots, c.reference, c.journeys_input, out).row_counts


def refresh_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Track the stored log, append the landed responses, then refresh only what they touch."""
    log, run = _log_over(spark, root, "refresh_incremental")
    incremental.write_partitioned_state(incremental.full_state(log.read()), f"{run}/state")
    appended = log.append(landing.read_poll_responses(read_table(spark, root, "poll_landing")), "landing-1")
    return incremental.refresh_in_place(spark, f"{run}/state", appended, log).calls


def _refreshed(spark: SparkSession, root: str, job: str, names: list[str]) -> tuple[Version, Version]:
    """Tables built from the stored log, before and after the landed responses were appended and taken in."""
    log, run = _log_over(spark, root, job)
    tables = refresh.ReliabilityTables(spark, f"{run}/tables", read_table(spark, root, "reference_records"))
    tables.build(log.read(), names)
    before = tables.tables.current()
    appended = log.append(landing.read_poll_responses(read_table(spark, root, "poll_landing")), "landing-1")
    tables.refresh(appended, log.read())
    return before, tables.tables.current()


def refresh_reliability_tables(spark: SparkSession, root: str) -> DataFrame:
    """Bring five stored tables up to date with the landed responses; how many rows of each changed."""
    names = [refresh.OBSERVATIONS, refresh.CALLS, refresh.PREDICTIONS, refresh.HEADWAYS, refresh.DAILY]
    return refresh.changes(*_refreshed(spark, root, "refresh_reliability_tables", names[1:]), names)


def refresh_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Graded predictions, kept current without grading the whole history again."""
    return _refreshed(spark, root, "refresh_predictions", [refresh.PREDICTIONS])[1].read(refresh.PREDICTIONS)


def refresh_headways(spark: SparkSession, root: str) -> DataFrame:
    """Headways against the timetable, kept current without a rebuild."""
    return _refreshed(spark, root, "refresh_headways", [refresh.HEADWAYS])[1].read(refresh.HEADWAYS)


# models


def eta_bias_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions corrected by the learned ETA bias."""
    return models.eta_bias_model(_chain(spark, root).persist_tracking().predictions).scored


def ghost_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out sightings with their learned chance of vanishing."""
    c = _chain(spark, root).persist_tracking()
    return models.ghost_risk_model(c.observations, c.calls).scored


def excess_wait_time(spark: SparkSession, root: str) -> DataFrame:
    return profiles.excess_wait_time(_chain(spark, root).schedule)
