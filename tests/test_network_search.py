"""Transfers and reachability against brute-force answers on a small made-up network."""

import datetime as dt
import itertools
import math
from collections import deque

import pytest
from pyspark.sql import functions as F

from builders import reference
from kerbside.operators import lookups, reachability, staging

# Made-up routes: (service, direction) -> stop codes in order; one loop, one repeated stop, one blank code.
ROUTES = {
    ("1", 1): ["A", "B", "C", "D"],
    ("1", 2): ["D", "C", "B", "A"],
    ("2", 1): ["C", "E", "F", "C"],
    ("3", 1): ["F", "G", "B", "G", "H"],
    ("4", 1): ["X", "Y"],
    ("5", 1): ["H", "", "I"],
}


@pytest.fixture(scope="module")
def routes(spark):
    recs = []
    for (svc, d), stops in ROUTES.items():
        for i, code in enumerate(stops):
            recs.append(("BusRoutes", {"ServiceNo": svc, "Direction": d, "StopSequence": i + 1, "BusStopCode": code,
                                       "Operator": "OP1", "Distance": i * 0.7}))
    return staging.stage_routes(reference(spark, recs))


def _positions():
    pos = {}
    for r, stops in ROUTES.items():
        first = {}
        for i, c in enumerate(stops):
            first.setdefault(c, i + 1)
        pos[r] = first
    return pos


def _rides(a, b):
    return [(r, p[b] - p[a]) for r, p in _positions().items() if a in p and b in p and p[a] < p[b]]


def test_one_transfer_matches_brute_force(spark, routes):
    stops = sorted({c for s in ROUTES.values() for c in s})
    pairs = [(a, b) for a, b in itertools.product(stops, stops)]
    req = spark.createDataFrame(
        [(i, dt.datetime(2026, 1, 1), "explore", [a, b]) for i, (a, b) in enumerate(pairs)],
        "request_id long, requested_at timestamp, command string, args array<string>",
    )
    got = sorted(tuple(r) for r in lookups.one_transfer_connections(req, routes).collect())
    want = []
    for i, (a, b) in enumerate(pairs):
        for t in stops:
            if t in (a, b):
                continue
            for (r1, n1), (r2, n2) in itertools.product(_rides(a, t), _rides(t, b)):
                if r1 != r2:
                    want.append((i, r1[0], r1[1], t, r2[0], r2[1], n1 + n2))
    assert got == sorted(want)
    direct = sorted(tuple(r) for r in lookups.direct_services(req, routes).collect())
    assert direct == sorted((i, r[0], r[1], n) for i, (a, b) in enumerate(pairs) for r, n in _rides(a, b))


def test_reachability_matches_breadth_first_search(spark, routes):
    origins = spark.createDataFrame([("A",), ("F",), ("X",), ("Q",), ("A",)], "bus_stop_code string")
    got = {(r.origin, r.bus_stop_code): r.min_rides
           for r in reachability.stop_reachability_hops(origins, routes).collect()}
    stops = {c for s in ROUTES.values() for c in s}
    want = {}
    for o in ["A", "F", "X", "Q"]:
        dist = {o: 0}
        queue = deque([o])
        while queue:
            x = queue.popleft()
            for y in stops:
                if y not in dist and _rides(x, y):
                    dist[y] = dist[x] + 1
                    queue.append(y)
        want.update({(o, y): d for y, d in dist.items() if d >= 1})
    assert got == want
    assert max(want.values()) >= 3


def test_approximate_quantiles_stay_within_rank_bound(spark, tables_small):
    from kerbside.operators import approximate
    from kerbside.plans.chain import ReliabilityChain

    chain = ReliabilityChain.from_tables(spark, tables_small)
    pred = chain.predictions.where(F.col("error_minutes").isNotNull()).persist()
    approx = {r.horizon: r for r in approximate.approx_eta_error_quantiles(pred).collect()}
    for horizon, row in approx.items():
        values = sorted(float(v[0]) for v in pred.where(F.col("horizon") == horizon).select("error_minutes").collect())
        n = len(values)
        assert row.n_scored == n
        for p, got in [(0.1, row.p10), (0.5, row.median), (0.9, row.p90)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not a value of the group"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
    pred.unpersist()


def test_approximate_daily_calls_close_to_exact(spark, tables_small):
    from kerbside.functions.columns import local_date
    from kerbside.operators import approximate
    from kerbside.plans.chain import ReliabilityChain

    obs = ReliabilityChain.from_tables(spark, tables_small).observations
    approx = approximate.approx_daily_calls(obs)
    exact = obs.groupBy("bus_stop_code", local_date("polled_at").alias("local_date")).agg(
        F.count_distinct("call_id").alias("exact")
    )
    rows = approx.join(exact, ["bus_stop_code", "local_date"]).collect()
    errors = [abs(r.n_calls - r.exact) / r.exact for r in rows]
    assert len(rows) == approx.count()
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_reachability_on_the_stored_network_matches_breadth_first_search(spark, tables_small):
    from kerbside.plans import jobs
    from kerbside.plans.chain import ReliabilityChain

    got = {(r.origin, r.bus_stop_code): r.min_rides for r in jobs.stop_reachability_hops(spark, tables_small).collect()}
    chain = ReliabilityChain.from_tables(spark, tables_small)
    positions = lookups.stop_positions(chain.routes).collect()
    by_route: dict = {}
    for p in positions:
        by_route.setdefault((p.service_no, p.direction), []).append((p.position, p.bus_stop_code))
    downstream: dict = {}
    for stops in by_route.values():
        stops.sort()
        for i, (_, x) in enumerate(stops):
            downstream.setdefault(x, set()).update(y for _, y in stops[i + 1:])
    origins = {r.bus_stop_code for r in chain.snapshots.select("bus_stop_code").distinct().collect()}
    want = {}
    for o in origins:
        dist = {o: 0}
        frontier = [o]
        while frontier:
            nxt = []
            for x in frontier:
                for y in downstream.get(x, ()):
                    if y not in dist:
                        dist[y] = dist[x] + 1
                        nxt.append(y)
            frontier = nxt
        want.update({(o, y): d for y, d in dist.items() if d >= 1})
    assert got == want


def test_approximate_headway_quantiles_stay_within_rank_bound(spark, tables_small):
    from kerbside.operators import approximate
    from kerbside.plans.chain import ReliabilityChain

    rows = ReliabilityChain.from_tables(spark, tables_small).schedule.persist()
    approx = approximate.approx_headway_quantiles(rows).collect()
    groups: dict = {}
    for r in rows.select("service_no", "period", "headway_minutes").collect():
        groups.setdefault((r.service_no, r.period), []).append(float(r.headway_minutes))
    assert len(approx) == len(groups)
    for a in approx:
        values = sorted(groups[(a.service_no, a.period)])
        n = len(values)
        assert a.n_headways == n
        for p, got in [(0.5, a.median_headway), (0.9, a.p90_headway)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n + 1e-9
    rows.unpersist()
