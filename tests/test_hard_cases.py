"""Cases that once went wrong.  All rows here are made up for the tests."""

import datetime as dt
import json

from kerbside.functions.schemas import BUS_SNAPSHOTS, REFERENCE_RECORDS
from kerbside.operators import lookups
from kerbside.plans import incremental, ingest
from kerbside.sources import landing, reference, storage

UTC = dt.timezone.utc


def _at(hour, minute, day=1):
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def _snapshot(at, *buses):
    """A poll of one stop; buses are (service, ETA)."""
    services = [{**({"ServiceNo": no} if no else {}), "NextBus": {"EstimatedArrival": eta.isoformat(), "Monitored": 1}} for no, eta in buses]
    return at, "00011", json.dumps({"BusStopCode": "00011", "Services": services})


def _log(spark, rows):
    return spark.createDataFrame([dict(zip(("polled_at", "bus_stop_code", "payload"), r)) for r in rows], BUS_SNAPSHOTS)


def test_refresh_over_midnight_leaves_no_stale_calls(spark):
    early, late = _at(23, 52), _at(0, 2, day=2)
    buses = [("7", _at(0, 10, day=2))]
    base = [_snapshot(early, *buses), _snapshot(late, *buses)]
    run = storage.new_run_dir(spark, "midnight")
    _log(spark, base).write.parquet(f"{run}/base")
    log = landing.SnapshotLog(spark, f"{run}/base", f"{run}/deltas")
    incremental.write_partitioned_state(incremental.full_state(log.read()), f"{run}/state")
    missing = _log(spark, [_snapshot(_at(23, 57), *buses)]).selectExpr("*", "polled_at as landed_at")
    refreshed = incremental.refresh_in_place(spark, f"{run}/state", log.append(missing, "late"), log).calls
    rebuilt = incremental.full_state(log.read()).calls
    assert sorted(map(str, refreshed.select(*rebuilt.columns).collect())) == sorted(map(str, rebuilt.collect()))


def _landed(spark, bodies):
    rows = [(_at(8, i), "00011", 200, body, _at(9, 0)) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "polled_at timestamp, bus_stop_code string, http_status int, body string, landed_at timestamp")


def test_only_one_whole_json_object_is_a_response(spark):
    bodies = ['{"Services": []}', ' {"Services": []} ', '{"Services": []} trailing', '{"Services": []}{"Services": []}', "{'Services': []}", '{"Services": []}, {"a": 1}']
    reasons = landing.classify_responses(_landed(spark, bodies)).orderBy("polled_at").select("reason").collect()
    assert [r[0] for r in reasons] == [None, None] + ["not_json"] * 4


def test_a_batch_can_be_ingested_again(spark):
    run = storage.new_run_dir(spark, "retry")
    log = landing.SnapshotLog(spark, None, f"{run}/deltas")
    landed = _landed(spark, ['{"Services": []}', "oops"])
    for _ in range(2):
        ingest.ingest_poll_runs(spark, landed, log, f"{run}/quarantine", "b1")
    assert log.read().count() == 1
    assert spark.read.parquet(f"{run}/quarantine").count() == 1


def test_a_number_that_becomes_text_is_a_change(spark):
    record = {"BusStopCode": "00011", "RoadName": 1}
    stored = spark.createDataFrame([("BusStops", _at(8, 0), json.dumps(record))], REFERENCE_RECORDS.fieldNames())
    for road, changed in ((1, 0), ("1", 1)):
        body = json.dumps({"value": [{"RoadName": road, "BusStopCode": "00011"}]})
        pages = spark.createDataFrame([("BusStops", 0, _at(9, 0), body)], "dataset string, page_skip int, fetched_at timestamp, body string")
        assert reference.reference_changes(stored, pages).count() == changed


def test_search_lowers_every_letter_by_itself(spark):
    stops = spark.createDataFrame([("1", "ΟΔΟΣΑ", ""), ("2", "İstanbul", "")], "bus_stop_code string, stop_name string, road_name string")
    requests = spark.createDataFrame([(1, _at(8, 0), "find", ["ΟΔΟΣ"]), (2, _at(8, 0), "find", ["istanbul"])],
                                     "request_id long, requested_at timestamp, command string, args array<string>")
    assert {(r.request_id, r.bus_stop_code) for r in lookups.search_stops(requests, stops).collect()} == {(1, "1"), (2, "2")}
