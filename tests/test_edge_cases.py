"""Rules at their edges, on small made-up inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import local, payload, reference, slot, snapshots
from kerbside.functions.columns import freq_bounds, horizon_of, period_of, tenths_of_minute
from kerbside.operators import lookups, network, quality, reliability, staging

DAY = "2026-10-08"


def test_blank_and_missing_slots_and_sentinels(spark):
    # Made-up payload: coordinates with the three no-fix texts, and feature variants.
    entry = {
        "7A": [
            slot(local(DAY, "07:32"), Latitude="", Feature="WAB"),
            slot(local(DAY, "07:40"), Latitude="0.0", Feature=""),
            {"EstimatedArrival": "2026-10-08T07:50:00+08:00", "Monitored": "1", "Latitude": "0"},
        ],
        "8": [slot(None), slot(local(DAY, "07:45"))],
    }
    rows = [(local(DAY, "07:30"), "00005", payload("99", entry)), (local(DAY, "07:30"), "00006", '{"Services": []}')]
    out = staging.flatten_arrivals(snapshots(spark, rows)).orderBy("service_no", "slot").collect()
    assert [(r.service_no, r.slot) for r in out] == [("7A", 1), ("7A", 2), ("7A", 3), ("8", 2)]
    assert [r.latitude for r in out[:3]] == [None, None, 0.0]
    assert [r.is_wheelchair_ok for r in out[:3]] == [True, False, None]
    assert out[0].bus_stop_code == "00005" and out[0].minutes_away == Decimal("2.0")
    assert out[2].is_monitored is True


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(15_000_000,), (-15_000_000,), (177_000_000,), (176_999_999,), (3_000_000,)], "us long")
    got = [r[0] for r in df.select(tenths_of_minute("us")).collect()]
    assert got == [Decimal("0.3"), Decimal("-0.3"), Decimal("3.0"), Decimal("2.9"), Decimal("0.1")]


def test_frequency_texts(spark):
    texts = ["07-12", "8", "8-", "-12", "12-07", "0", "", "-", "00-00", None]
    lo, hi = freq_bounds("f")
    got = [(r[0], r[1]) for r in spark.createDataFrame([(t,) for t in texts], "f string").select(lo, hi).collect()]
    assert got == [(7, 12), (8, 8), (8, 8), (None, 12), (12, 7), (0, 0), (None, None), (None, None), (None, None),
                   (None, None)]


def test_frequency_text_that_is_not_a_number_fails(spark):
    lo, _ = freq_bounds("f")
    with pytest.raises(Exception):
        spark.createDataFrame([("abc",)], "f string").select(lo).collect()


def test_horizon_and_period_edges(spark):
    mins = spark.createDataFrame([(Decimal("-0.5"),), (Decimal("2.9"),), (Decimal("3.0"),), (Decimal("15.0"),)],
                                 "m decimal(12,1)")
    assert [r[0] for r in mins.select(horizon_of("m")).collect()] == ["0-3 min", "0-3 min", "3-6 min", "15+ min"]
    times = ["06:29:59", "06:30:00", "08:30:00", "08:30:30", "08:31:00", "16:59:00", "16:59:30", "17:00:00",
             "19:00:00", "19:00:01"]
    df = spark.createDataFrame([(local(DAY, t),) for t in times], "t timestamp")
    assert [r[0] for r in df.select(period_of("t")).collect()] == [
        "PM off-peak", "AM peak", "AM peak", "PM off-peak", "AM off-peak", "AM off-peak", "PM off-peak", "PM peak",
        "PM peak", "PM off-peak"]


def test_friday_evening_utc_is_a_local_weekend(spark):
    friday = dt.datetime(2026, 10, 9, 16, 30)
    rows = spark.createDataFrame([("00005", "7A", 1, 2, friday, friday - dt.timedelta(minutes=8), Decimal("8.0"))],
                                 "bus_stop_code string, service_no string, session_no long, bus_index long, "
                                 "arrived_at timestamp, previous_arrived_at timestamp, headway_minutes decimal(12,1)")
    empty_dirs = spark.createDataFrame([], "service_no string, bus_stop_code string, direction int")
    empty_svc = spark.createDataFrame([], "service_no string, direction int, am_peak_freq_max int, "
                                          "am_offpeak_freq_max int, pm_peak_freq_max int, pm_offpeak_freq_max int")
    out = reliability.headways_vs_schedule(rows, empty_dirs, empty_svc).collect()[0]
    assert out.is_weekday is False and out.scheduled_max_minutes is None
    assert out.arrived_at_local == dt.datetime(2026, 10, 10, 0, 30)


def _loop_network(spark):
    # Made-up loop route A, B, C, A on one service.
    recs = [("BusStops", {"BusStopCode": c, "Description": f"Stop {c}", "RoadName": "Loop Rd",
                          "Latitude": 1.3, "Longitude": 103.8}) for c in ["A", "B", "C"]]
    recs += [("BusRoutes", {"ServiceNo": "9", "Operator": "OP1", "Direction": 1, "StopSequence": i + 1,
                            "BusStopCode": c, "Distance": 0.5 * i, "WD_FirstBus": "0500", "WD_LastBus": "-"})
             for i, c in enumerate(["A", "B", "C", "A"])]
    recs += [("BusServices", {"ServiceNo": "9", "Direction": 1, "Operator": "OP1", "Category": "TRUNK",
                              "AM_Peak_Freq": "07-12", "AM_Offpeak_Freq": "8", "PM_Peak_Freq": "-",
                              "PM_Offpeak_Freq": ""})]
    ref = reference(spark, recs)
    return staging.stage_stops(ref), staging.stage_routes(ref), staging.stage_services(ref)


def test_loop_leg_multiplies_and_fails_order_rule(spark):
    stops, routes, services = _loop_network(spark)
    legs_in = spark.createDataFrame([("to_work", "A", 1, "9", 1, "B", "A")],
                                    "trip string, route string, leg int, service_no string, direction int, "
                                    "board_stop string, alight_stop string")
    legs = network.journey_legs(legs_in, network.dim_routes(routes, stops, services))
    assert sorted(r.n_stops for r in legs.collect()) == [-1, 2]
    assert [r.alight_sequence for r in quality.check_leg_order(legs).collect()] == [1]
    totals = network.journey_totals(legs).collect()
    assert [(t.n_legs, t.total_stops, t.total_km) for t in totals] == [(1, 2, Decimal("1.000"))]


def test_direct_search_does_not_ride_back_to_a_loop_origin(spark):
    _, routes, _ = _loop_network(spark)
    req = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), "explore", ["B", "A"]),
                                 (2, dt.datetime(2026, 1, 1), "explore", ["A", "C"]),
                                 (3, dt.datetime(2026, 1, 1), "explore", ["A", "A"])],
                                "request_id long, requested_at timestamp, command string, args array<string>")
    got = [(r.request_id, r.n_stops) for r in lookups.direct_services(req, routes).collect()]
    assert got == [(2, 2)]


def test_stop_search_is_literal(spark):
    recs = [("BusStops", {"BusStopCode": "1", "Description": "100% Mall", "RoadName": "Main St"}),
            ("BusStops", {"BusStopCode": "2", "Description": "Plain Stop", "RoadName": "Side_Rd"}),
            ("BusStops", {"BusStopCode": "3", "Description": "Café Ñandú", "RoadName": "Main St"})]
    stops = staging.stage_stops(reference(spark, recs))
    req = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), "find", ["%"]), (2, dt.datetime(2026, 1, 1), "find", ["_"]),
         (3, dt.datetime(2026, 1, 1), "find", ["MAIN", "st"]), (4, dt.datetime(2026, 1, 1), "find", []),
         (5, dt.datetime(2026, 1, 1), "find", ["café ñ"]), (6, dt.datetime(2026, 1, 1), "find", ["cafe"])],
        "request_id long, requested_at timestamp, command string, args array<string>")
    got = sorted((r.request_id, r.bus_stop_code) for r in lookups.search_stops(req, stops).collect())
    assert got == [(1, "1"), (2, "2"), (3, "1"), (3, "3"), (5, "3")]


def test_checks_ignore_null_key_parts_and_warn_on_orphans(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("b", 1)], "k string, n int")
    dup = quality.check_unique(df, ["k", "n"], "t").collect()
    assert [(r.key_text, r.n_rows) for r in dup] == [("b|1", 2)]
    stops, routes, services = _loop_network(spark)
    orphan_routes = routes.unionByName(routes.limit(1).withColumn("bus_stop_code", F.lit("Z")))
    assert [r.bus_stop_code for r in quality.check_route_stop_orphans(orphan_routes, stops).collect()] == ["Z"]


def test_dim_stops_tracked_flag_is_strict(spark):
    stops, routes, _ = _loop_network(spark)
    t = local(DAY, "08:00")
    rows = [(t - dt.timedelta(days=1), "A", payload("A", {"9": [t]})),
            (t - dt.timedelta(hours=1), "B", payload("B", {"9": [t]})),
            (t, "C", '{"Services": []}')]
    snaps = snapshots(spark, rows)
    dims = {r.bus_stop_code: r for r in network.dim_stops(stops, routes, staging.flatten_arrivals(snaps), snaps).collect()}
    assert (dims["A"].is_tracked, dims["B"].is_tracked, dims["C"].is_tracked) == (False, True, False)
    assert dims["A"].n_services == 1
