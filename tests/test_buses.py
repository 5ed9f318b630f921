"""Buses followed along routes, first and last buses, and record history, on hand-worked rows made up for the tests."""

import datetime as dt
import json

import pytest

from builders import local, reference
from kerbside.operators import buses, timetable
from kerbside.sources.reference_history import keep_reference_history

STOPS = ["00001", "00002", "00003", "00004"]


@pytest.fixture(scope="module")
def routes(spark):
    return spark.createDataFrame([("7", 1, i, s) for i, s in enumerate(STOPS, 1)],
                                 "service_no string, direction int, stop_sequence int, bus_stop_code string")


def at(minute):
    return dt.datetime(2026, 3, 2, 8, minute)


def test_buses_keep_their_identity_and_bunch(spark, routes):
    # minute of each bus at stops 1 to 4; z starts at stop 3
    times = {"x": [0, 5, 10, 15], "y": [6, 8, 11, 20], "z": [None, None, 12, 17]}
    rides = [("7", 1, STOPS[a], STOPS[b], f"{bus}{a + 1}", f"{bus}{b + 1}", at(when[a]), at(when[b]))
             for bus, when in times.items() for a in range(4) for b in range(a + 1, 4)
             if when[a] is not None and (a, b) != (0, 3)]
    table = spark.createDataFrame(rides, "service_no string, direction int, from_stop string, to_stop string, from_call_id string, "
                                         "to_call_id string, departed_at timestamp, arrived_at timestamp")
    followed = buses.follow_buses(table, routes)
    first = {"x": 0, "y": 0, "z": 2}
    assert sorted((r.call_id, r.bus_id, r.minutes_from_start) for r in followed.collect()) == [
        (f"{bus}{i + 1}", f"{bus}{first[bus] + 1}", float(when[i] - when[first[bus]]))
        for bus, when in times.items() for i in range(first[bus], 4)]
    spots = buses.find_bunching_spots(followed, routes).orderBy("bus_stop_code").collect()
    # at stop 3 only x and y have an earlier stop in common; at stop 4 x and z stay two minutes apart
    assert [(r.n_buses, r.n_bunched, r.n_formed, r.n_dissolved) for r in spots] == [(2, 0, 0, 0), (2, 0, 0, 0), (3, 3, 1, 0), (3, 1, 0, 2)]
    assert buses.follow_buses(table.limit(0), routes).count() == 0


def test_ghosts_that_turn_up_further_on(spark, routes):
    # call, stop, outcome, minute of last sighting or arrival, position
    rows = [("a", 1, "vanished", 5, 1.1), ("b", 3, "arrived", 12, 1.1), ("c", 2, "arrived", 9, 1.1),
            ("d", 3, "vanished", 5, 1.2), ("e", 1, "arrived", 20, 1.2),  # arrived, but at a stop before
            ("f", 1, "vanished", 5, 0.0), ("g", 2, "arrived", 9, 0.0),  # no position
            ("h", 1, "vanished", 5, 1.3),  # seen nowhere else
            ("i", 1, "vanished", 5, 1.4), ("j", 2, "arrived", 4, 1.4)]  # arrived too early
    calls = spark.createDataFrame([(c, "7", STOPS[s - 1], o, at(m), at(m) if o == "arrived" else None) for c, s, o, m, _ in rows],
                                  "call_id string, service_no string, bus_stop_code string, outcome string, last_seen_at timestamp, arrived_at timestamp")
    observations = spark.createDataFrame([(c, at(0), STOPS[s - 1], "7", i) for i, (c, s, *_) in enumerate(rows)],
                                         "call_id string, polled_at timestamp, bus_stop_code string, service_no string, slot int")
    arrivals = spark.createDataFrame([(at(0), STOPS[s - 1], "7", i, x, x) for i, (_, s, _, _, x) in enumerate(rows)],
                                     "polled_at timestamp, bus_stop_code string, service_no string, slot int, latitude double, longitude double")
    found = buses.trace_ghosts(arrivals, observations, calls, routes).collect()
    assert sorted((r.call_id, r.verdict, r.last_stop) for r in found) == [
        ("a", "passed", "00003"), ("d", "lost", "00001"), ("f", "timetable_only", None), ("h", "lost", None), ("i", "lost", "00002")]


def test_first_and_last_buses(spark):
    hours = {"WD_FirstBus": "0530", "WD_LastBus": "0015", "SAT_FirstBus": "-", "SAT_LastBus": "-", "SUN_FirstBus": "-", "SUN_LastBus": "-"}
    records = reference(spark, [
        ("BusRoutes", {"ServiceNo": "7", "BusStopCode": "00001", **hours}),
        ("BusRoutes", {"ServiceNo": "7", "BusStopCode": "00001", **hours, "WD_FirstBus": "0600", "WD_LastBus": "2330"}),
        ("BusRoutes", {"ServiceNo": "8", "BusStopCode": "00001", **hours, "WD_FirstBus": "-"}),
        ("BusRoutes", {"ServiceNo": "9", "BusStopCode": "00001", **hours, "WD_FirstBus": "0538", "WD_LastBus": "1200"})])
    monday, tuesday = "2026-03-02", "2026-03-03"
    polls = [local(monday, "05:23"), local(monday, "05:32"), local(tuesday, "00:15")]
    snapshots = spark.createDataFrame([(p, "00001") for p in polls], "polled_at timestamp, bus_stop_code string")
    calls = spark.createDataFrame([
        ("00001", "7", "vanished", local(monday, "05:29")), ("00001", "7", "arrived", local(monday, "05:33")),
        ("00001", "7", "unknown", local(tuesday, "00:12")), ("00001", "7", "arrived", local(tuesday, "05:00"))],
        "bus_stop_code string, service_no string, outcome string, last_eta timestamp")
    found = timetable.check_first_last_buses(snapshots, records, calls).collect()
    day = dt.date(2026, 3, 2)
    # no poll follows within seven minutes of 05:38, and none is near noon, so service 9 has no row
    assert sorted((r.service_no, r.service_date, r.which, r.scheduled_at, r.minutes_late) for r in found) == [
        ("7", day, "first", local(monday, "05:30"), 3.0), ("7", day, "last", local(tuesday, "00:15"), -3.0),
        ("8", day, "last", local(tuesday, "00:15"), None)]


def test_history_of_records(spark, tmp_path):
    loaded, first, second = (dt.datetime(2026, 1, day) for day in (1, 2, 3))
    stored = reference(spark, [("BusStops", {"a": 1, "b": 2}), ("BusStops", {"a": 2}), ("BusStops", {"a": 2}), ("BusServices", {"s": 1})], loaded)

    def download(when, *records):
        return spark.createDataFrame([("BusStops", 0, when, json.dumps({"value": list(records)}))],
                                     "dataset string, page_skip int, fetched_at timestamp, body string")

    def rows(pages):
        table = keep_reference_history(spark, stored, pages, str(tmp_path))
        return sorted(((r.record, r.valid_from, r.valid_to) for r in table.collect()), key=str)

    after = [('{"a":1,"b":2}', loaded, None), ('{"a":2}', loaded, first), ('{"a":3}', first, None), ('{"s":1}', loaded, None)]
    assert rows(download(first, {"b": 2, "a": 1}, {"a": 3})) == after
    assert rows(download(first, {"b": 2, "a": 1}, {"a": 3})) == after
    back = rows(download(second, {"a": 2}))
    assert ('{"a":2}', second, None) in back and ('{"a":2}', loaded, first) in back and ('{"a":3}', first, second) in back and len(back) == 5
    assert [r for r in rows(download(second)) if r[2] is None] == [('{"s":1}', loaded, None)]
