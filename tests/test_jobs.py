"""Whole jobs: ingestion replay, reference swap, build, quality report and models."""

import json

import pytest
from pyspark.sql import functions as F

from framecompare import assert_same_rows, rows_of_spark
from kerbside.operators import models, quality
from kerbside.plans import build, ingest, jobs
from kerbside.plans.chain import ReliabilityChain
from kerbside.sources import landing, reference, storage
from kerbside.sources.tables import read_table, table_path


def test_replayed_landing_loads_nothing(spark, tables_small):
    run = storage.new_run_dir(spark, "test_replay")
    log = landing.SnapshotLog(spark, table_path(tables_small, "bus_snapshots"), f"{run}/deltas")
    landed = read_table(spark, tables_small, "poll_landing")
    first = ingest.ingest_poll_runs(spark, landed, log, f"{run}/q1", "b1")
    after_first = rows_of_spark(log.read())
    second = ingest.ingest_poll_runs(spark, landed, log, f"{run}/q2", "b2")
    assert second.report.agg(F.sum("n_loaded")).collect()[0][0] == 0
    assert_same_rows(rows_of_spark(log.read()), after_first, "log after replay")
    totals = first.report.agg(*[F.sum(c) for c in ["n_attempted", "n_loaded", "n_already_stored", "n_rejected"]])
    att, loaded, stored, rejected = totals.collect()[0]
    assert att == loaded + stored + rejected and loaded > 0
    # the stored rows are never changed
    stored_rows = rows_of_spark(read_table(spark, tables_small, "bus_snapshots"))
    kept = set(after_first)
    assert all(r in kept for r in stored_rows)
    # rejected plus accepted rows are exactly the landing
    assert landing.read_poll_responses(landed).count() + landing.rejected_responses(landed).count() == landed.count()


def test_rejection_reasons(spark):
    # Made-up landed responses, one per rule.
    rows = [
        (None, '{"Services": []}'), (503, "Service Unavailable"), (200, None), (200, '{"Services": [{"Service'),
        (200, "<html>oops</html>"), (200, '{"BusStopCode": "1"}'), (200, '{"Services": "none"}'), (200, '{"Services": []}'),
    ]
    df = spark.createDataFrame(
        [("2026-01-01 00:00:00", str(i), s, b, "2026-01-01 00:01:00") for i, (s, b) in enumerate(rows)],
        "polled_at string, bus_stop_code string, http_status int, body string, landed_at string",
    ).withColumn("polled_at", F.col("polled_at").cast("timestamp")).withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    got = {r.bus_stop_code: r.reason for r in landing.rejected_responses(df).collect()}
    assert got == {"0": "no_response", "1": "http_error", "2": "not_json", "3": "not_json", "4": "not_json",
                   "5": "no_services", "6": "no_services"}
    assert [r.bus_stop_code for r in landing.read_poll_responses(df).collect()] == ["7"]


def test_reference_swap_keeps_undownloaded_and_empties_empty(spark, tables_small):
    stored = read_table(spark, tables_small, "reference_records")
    pages = read_table(spark, tables_small, "reference_pages")
    # Made-up download: BusStops arrives as one empty page only.
    empty_stops = pages.where(F.col("dataset") == "BusServices").unionByName(
        pages.where(F.col("dataset") == "BusStops").limit(1).withColumn("body", F.lit('{"value":[]}'))
    )
    table = reference.ReferenceTable(spark, f"{storage.new_run_dir(spark, 'test_ref')}/reference")
    summary = {r.dataset: r for r in ingest.load_reference_datasets(spark, stored, empty_stops, table).summary.collect()}
    assert summary["BusStops"].n_records == 0 and summary["BusStops"].replaced
    assert summary["BusRoutes"].n_records == stored.where(F.col("dataset") == "BusRoutes").count()
    assert not summary["BusRoutes"].replaced


def test_reference_changes_match_a_direct_comparison(spark, tables_small):
    stored = read_table(spark, tables_small, "reference_records")
    pages = read_table(spark, tables_small, "reference_pages")
    got = {(r.dataset, r.record_key): r.change for r in reference.reference_changes(stored, pages).collect()}

    def keyed(rows, dataset):
        fields = reference.RECORD_KEYS[dataset]
        out = {}
        for payload in rows:
            rec = json.loads(payload)
            key = "|".join(str(rec.get(f)) for f in fields)
            out.setdefault(key, set()).add(json.dumps({k: str(v) for k, v in sorted(rec.items())}))
        return out

    new_records = [r.record for r in reference.read_dataset_pages(pages).collect()]
    new_by_ds = {}
    for r in reference.read_dataset_pages(pages).collect():
        new_by_ds.setdefault(r.dataset, []).append(r.record)
    want = {}
    for ds in {r.dataset for r in pages.select("dataset").distinct().collect()}:
        old = keyed([r.payload for r in stored.where(F.col("dataset") == ds).collect()], ds)
        new = keyed(new_by_ds.get(ds, []), ds)
        for k in set(old) | set(new):
            if k not in old:
                want[(ds, k)] = "added"
            elif k not in new:
                want[(ds, k)] = "removed"
            elif old[k] != new[k]:
                want[(ds, k)] = "changed"
    assert new_records
    assert got == want


def test_quality_report_flags_planted_violations(spark, tables_small):
    chain = ReliabilityChain.from_tables(spark, tables_small)
    rel = jobs._quality_relations(chain)
    clean = {r.check_name: r for r in quality.quality_report(rel).collect()}
    assert len(clean) == 22
    planted = dict(rel)
    planted["stage_stops"] = rel["stage_stops"].unionByName(rel["stage_stops"].limit(1))
    planted["flatten_arrivals"] = rel["flatten_arrivals"].unionByName(
        rel["flatten_arrivals"].limit(1).withColumn("slot", F.lit(4)).withColumn("service_no", F.lit(None).cast("string"))
    )
    bad = {r.check_name: r for r in quality.quality_report(planted).collect()}
    assert bad["unique:stage_stops"].n_failures == clean["unique:stage_stops"].n_failures + 1
    assert bad["unique:stage_stops"].status == "error"
    assert bad["accepted_values:flatten_arrivals.slot"].n_failures == 1
    assert bad["not_null:flatten_arrivals.service_no"].n_failures == clean["not_null:flatten_arrivals.service_no"].n_failures + 1
    rel_check = bad["relationships:stage_routes.bus_stop_code"]
    assert rel_check.status == ("warn" if rel_check.n_failures else "pass")


def test_build_writes_every_relation(spark, tables_small):
    chain = ReliabilityChain.from_tables(spark, tables_small)
    out = f"{storage.new_run_dir(spark, 'test_build')}/tables"
    result = build.build_reliability_tables(spark, chain.snapshots, chain.reference, chain.journeys_input, out)
    counts = {r.relation: r.n_rows for r in result.row_counts.collect()}
    assert set(counts) == set(build.BUILD_ORDER)
    assert counts["track_observations"] == counts["score_predictions"] == counts["flatten_arrivals"]
    assert counts["bus_calls"] == build.read_built(spark, result.paths["track_observations"]).select("call_id").distinct().count()
    has_error = result.quality.where(F.col("status") == "error").count() > 0
    assert result.failed == has_error


@pytest.mark.parametrize("name", ["eta_bias_model", "ghost_risk_model"])
def test_models_beat_naive_on_held_out_rows(spark, tables_small, name):
    chain = ReliabilityChain.from_tables(spark, tables_small).persist_tracking()
    if name == "eta_bias_model":
        scored = models.eta_bias_model(chain.predictions).scored
        raw, corrected = scored.agg(F.avg(F.abs("error_minutes")), F.avg(F.abs("corrected_error_minutes"))).collect()[0]
        assert corrected < raw
    else:
        scored = models.ghost_risk_model(chain.observations, chain.calls).scored
        assert models.area_under_roc(scored) > 0.55


def test_chain_over_built_tables_gives_the_same_profiles(spark, tables_small):
    from kerbside.operators import profiles, reliability

    chain = ReliabilityChain.from_tables(spark, tables_small)
    out = f"{storage.new_run_dir(spark, 'test_built_chain')}/tables"
    build.build_reliability_tables(spark, chain.snapshots, chain.reference, chain.journeys_input, out)
    built = ReliabilityChain.from_built(spark, out, tables_small)
    fresh = ReliabilityChain.from_tables(spark, tables_small)
    for make in [lambda c: reliability.eta_error_profile(c.predictions),
                 lambda c: profiles.service_daily_reliability(c.calls, c.schedule),
                 lambda c: reliability.reliability_ranking(c.schedule)]:
        assert_same_rows(rows_of_spark(make(built)), rows_of_spark(make(fresh)), "built vs fresh")
