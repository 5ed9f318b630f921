"""Landed files, and a log of many batches.  Stops and response texts are made up for the tests, the broken ones too."""

import datetime as dt
from collections import Counter

from kerbside.functions.schemas import BUS_SNAPSHOTS
from kerbside.plans import ingest
from kerbside.sources import landing, storage

GOOD = '{"BusStopCode": "1", "Services": []}'


def at(minute, day=2):
    return dt.datetime(2026, 3, day, 8, minute)


def rows(log):
    return Counter(map(tuple, log.read().collect()))


def new_log(spark, stored):
    run = storage.new_run_dir(spark, "test-log")
    spark.createDataFrame(stored, BUS_SNAPSHOTS).write.parquet(f"{run}/base")
    return landing.SnapshotLog(spark, f"{run}/base", f"{run}/batches"), run


def test_text_that_is_not_one_object_is_rejected(spark):
    bodies = {
        GOOD: None, '{"Services": [{"x": "]}"}]}': None, ' {"Services": []} ': None,
        '{"Services": []}] junk': "not_json", '{"Services": []}], {"a": 1}': "not_json", '{"Services": []}} junk': "not_json",
        '{"Services": []}, "y": 1': "not_json", '{"Services": []} {}': "not_json", "[]": "not_json", "": "not_json", "{}": "no_services",
    }
    table = spark.createDataFrame([(200, body) for body in bodies], "http_status int, body string")
    assert {r.body: r.reason for r in landing.classify_responses(table).collect()} == bodies


def test_every_landed_file_has_an_outcome(spark, tmp_path):
    log, run = new_log(spark, [(at(0), "1", "old")])
    files = [
        ("a", at(0), "1", 5, GOOD, "already_stored"), ("b", at(1), "1", 7, GOOD, "repeat"), ("c", at(1), "1", 6, GOOD + "\n", "loaded"),
        ("d", at(1), "2", 6, "{", "rejected"), ("e", at(1), "2", 8, GOOD, "loaded"), ("f", at(1), "2", 8, GOOD, "repeat"), ("g", at(1), "3", 8, "", "rejected"),
    ]
    (tmp_path / "run").mkdir()
    for name, *_, body, _ in files:
        (tmp_path / "run" / f"{name}.json").write_text(body)
    listing = spark.createDataFrame([(f"{f[0]}.json", f[1], f[2], at(f[3])) for f in files], "file_name string, polled_at timestamp, bus_stop_code string, landed_at timestamp")
    outcome = lambda batch: Counter(
        tuple(r) for r in ingest.ingest_landed_files(spark, str(tmp_path), listing, log, f"{run}/quarantine", batch).collect())
    assert outcome("one") == Counter((f[1], f[2], at(f[3]), f[5]) for f in files)
    stored = Counter([(at(0), "1", "old"), (at(1), "1", GOOD + "\n"), (at(1), "2", GOOD)])
    assert rows(log) == stored
    assert {r.file_name: r.reason for r in spark.read.parquet(f"{run}/quarantine").collect()} == {"d.json": "not_json", "g.json": "not_json"}
    assert {x[3] for x in outcome("two")} == {"already_stored", "rejected"} and rows(log) == stored


def test_compaction_keeps_every_row(spark):
    log, _ = new_log(spark, [(at(0), "1", "é"), (at(0, 3), "1", "b")])
    landed = lambda *polls: spark.createDataFrame([(*p, at(59, 9)) for p in polls], "polled_at timestamp, bus_stop_code string, payload string, landed_at timestamp")
    for minute in range(1, 4):
        log.append(landed((at(minute), "1", GOOD), (at(minute, 3), "2", GOOD)), f"batch {minute}")
    before, reader = rows(log), log.read()
    assert log.compact() == {"2026-03-02", "2026-03-03"} and log.compact() == set()
    assert rows(log) == before and Counter(map(tuple, reader.collect())) == before
    # one file per date, where there was one per batch
    files = {r[0] for r in log.read().selectExpr("input_file_name()").collect()}
    assert len(files) == 2
    assert [tuple(r)[1:] for r in landing.log_dates(log.read()).orderBy("log_date").collect()] == [(4, 4, 1, 3 * len(GOOD) + 1), (4, 4, 2, 3 * len(GOOD) + 1)]
    # a compacted log goes on: stored rows win, and only the new batch's date is gathered again
    log.append(landed((at(1), "1", "changed"), (at(5, 3), "1", GOOD)), "batch 4")
    assert rows(log) == before + Counter([(at(5, 3), "1", GOOD)])
    assert {r.payload for r in log.read(since=at(4, 3)).collect()} == {GOOD}
    kept = log.by_date.current().days("snapshots")["2026-03-02"]
    assert log.compact() == {"2026-03-03"} and log.by_date.current().days("snapshots")["2026-03-02"] == kept
    assert rows(log) == before + Counter([(at(5, 3), "1", GOOD)])
