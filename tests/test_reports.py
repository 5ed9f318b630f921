"""Reports on hand-worked rows.  All stops, services and times are made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from kerbside.operators import lookups, reliability


def minutes(*values):
    return [None if v is None else Decimal(str(v)) for v in values]


def rounded(rows):
    return {tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows}


def test_eta_errors_per_horizon(spark):
    errors = [("0-3 min", e) for e in minutes(0, 1, 2, 3, 10)] + [("3-6 min", e) for e in minutes(-2.5, None)] + [("15+ min", None)]
    table = spark.createDataFrame(errors, "horizon string, error_minutes decimal(12,1)")
    # of five ordered values, the tenth part lies 0.4 of the way from the first to the second
    assert rounded(reliability.eta_error_profile(table).collect()) == {("0-3 min", 5, 0.4, 2.0, 7.2), ("3-6 min", 1, -2.5, -2.5, -2.5)}


def test_outcome_and_gps_shares(spark):
    calls = [("1", "7", o) for o in ("arrived", "arrived", "vanished", "unknown")] + [("1", None, "vanished")]
    table = spark.createDataFrame(calls, "bus_stop_code string, service_no string, outcome string")
    assert rounded(reliability.outcome_rates(table).collect()) == {("1", "7", 4, 0.5, 0.25, 0.25), ("1", None, 1, 0.0, 1.0, 0.0)}
    seen = spark.createDataFrame([("1", 1, True), ("1", 1, True), ("1", 1, None), ("1", 2, False)], "bus_stop_code string, slot int, is_monitored boolean")
    assert rounded(reliability.gps_coverage(seen).collect()) == {("1", 1, 3, round(2 / 3, 9)), ("1", 2, 1, 0.0)}


def test_lowest_direction_of_a_stop(spark):
    routes = spark.createDataFrame([("7", 2, "1"), ("7", 1, "1"), ("7", 2, "2"), (None, 1, "1")], "service_no string, direction int, bus_stop_code string")
    assert rounded(reliability.stop_directions(routes).collect()) == {("7", "1", 1), ("7", "2", 2)}


GAPS = "bus_stop_code string, service_no string, session_no long, bus_index long, arrived_at timestamp, headway_minutes decimal(12,1), period string, scheduled_max_minutes int"


def gaps(spark, rows):
    at = lambda minute: dt.datetime(2026, 3, 2, 8, minute)
    return spark.createDataFrame([("1", service, 1, bus, at(minute), Decimal(str(gap)), "AM peak", planned) for service, bus, minute, gap, planned in rows], GAPS)


def test_bunched_buses_and_the_gap_behind_them(spark):
    rows = gaps(spark, [("7", 2, 10, 2.0, 10), ("7", 3, 25, 15.0, 10), ("7", 4, 27, 2.1, None), ("8", 1, 5, 0.0, 10)])
    found = {(r.service_no, r.bus_index): (r.is_bunched, r.next_headway_minutes, r.next_exceeds_schedule) for r in reliability.bunching(rows).collect()}
    assert found == {("7", 2): (True, Decimal("15.0"), True), ("7", 3): (False, Decimal("2.1"), None), ("7", 4): (False, None, None), ("8", 1): (True, None, None)}


def test_ranking_breaks_ties_by_headways_then_service(spark):
    rows = gaps(spark, [("7", i, i, 12, 10) for i in range(2)] + [("8", i, i, 12, 10) for i in range(3)] + [("6", i, i, 12, 10) for i in range(2)]
                + [("9", 1, 1, 12, 10), ("9", 2, 2, 10, 10), ("5", 1, 1, 99, None)])
    ranked = reliability.reliability_ranking(rows, 4).orderBy("rank").collect()
    assert [(r.service_no, r.n_headways, r.share_above, r.median_headway, round(r.p90_headway, 9)) for r in ranked] == [
        ("8", 3, 1.0, 12.0, 12.0), ("6", 2, 1.0, 12.0, 12.0), ("7", 2, 1.0, 12.0, 12.0), ("9", 2, 0.5, 11.0, 11.8)]


def test_a_question_asked_often_is_answered_for_each_request(spark):
    routes = spark.createDataFrame([("7", 1, i, stop) for i, stop in enumerate("ABCA", 1)] + [("8", 2, 5, "A"), ("8", 2, 9, "C")],
                                   "service_no string, direction int, stop_sequence int, bus_stop_code string")
    asked = [(i, "explore", ["A", "C"]) for i in range(50)] + [(50, "explore", ["C", "A"]), (51, "explore", ["A", None]), (0, "explore", ["A", "C"])]
    requests = spark.createDataFrame(asked, "request_id long, command string, args array<string>")
    found = Counter(map(tuple, lookups.direct_services(requests, routes).collect()))
    assert found == Counter([(i, "7", 1, 2) for i in range(50)] + [(i, "8", 2, 4) for i in range(50)])
    seen = []
    lookups.asked_once(lookups.explore_pair_requests(requests), ["from_stop", "to_stop"], lambda pairs: seen.append(pairs.count()) or pairs.select("request_id"))
    assert seen == [3]  # 51 requests, three questions
