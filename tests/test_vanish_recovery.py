"""Vanished calls matched to the later call that looks like the same bus."""

import datetime as dt

from pyspark.sql import functions as F

from kerbside.operators import reliability
from kerbside.plans.chain import ReliabilityChain
from kerbside.settings import DEFAULT_SETTINGS


def _t(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 10, 8, 0, minute, second)


def test_hand_built_sessions(spark):
    # Made-up calls of one stop and service.  Session 1: call A vanishes at minute 10
    # with ETA 12:00; B and C both first appear at minute 15 with ETAs within two
    # minutes (the lower bus index wins); D appears before A's last sighting and E's
    # ETA is too far off.  Session 2 has a near-identical bus that must not match.
    # Call N vanishes without an ETA and call F vanishes with nothing after it.
    calls = [
        ("A", 1, 1, _t(10), _t(12), "vanished"),
        ("B", 1, 3, _t(15), _t(13), "arrived"),
        ("C", 1, 2, _t(18), _t(11), "arrived"),
        ("D", 1, 4, _t(20), _t(12), "arrived"),
        ("E", 1, 5, _t(25), _t(20), "arrived"),
        ("F", 1, 6, _t(40), _t(45), "vanished"),
        ("N", 1, 7, _t(10), None, "vanished"),
        ("G", 2, 1, _t(50), _t(12), "arrived"),
        ("H", 1, 8, _t(15), _t(14, 1), "arrived"),
    ]
    first = {"A": (_t(0), _t(12)), "B": (_t(15), _t(13)), "C": (_t(15), _t(11, 30)),
             "D": (_t(5), _t(12)), "E": (_t(15), _t(20)), "F": (_t(30), _t(45)),
             "N": (_t(5), None), "G": (_t(11), _t(12)), "H": (_t(15), _t(14, 1))}
    obs_rows, call_rows = [], []
    for cid, session, idx, last_seen, last_eta, outcome in calls:
        seen, eta = first[cid]
        obs_rows.append((cid, "00011", "7", session, idx, seen, eta))
        obs_rows.append((cid, "00011", "7", session, idx, last_seen, last_eta))
        call_rows.append((cid, "00011", "7", session, idx, last_seen, last_eta, outcome))
    schema_obs = ("call_id string, bus_stop_code string, service_no string, session_no long, "
                  "bus_index long, polled_at timestamp, eta timestamp")
    schema_calls = ("call_id string, bus_stop_code string, service_no string, session_no long, "
                    "bus_index long, last_seen_at timestamp, last_eta timestamp, outcome string")
    out = reliability.vanish_recovery(
        spark.createDataFrame(obs_rows, schema_obs), spark.createDataFrame(call_rows, schema_calls)
    )
    got = {r.call_id: r for r in out.collect()}
    assert set(got) == {"A", "F", "N"}
    assert got["A"].is_recovered and got["A"].recovered_call_id == "C"
    assert got["A"].recovered_bus_index == 2 and got["A"].reappeared_at == _t(15)
    assert float(got["A"].eta_shift_minutes) == -0.5
    assert not got["F"].is_recovered and got["F"].recovered_call_id is None
    assert not got["N"].is_recovered


def test_a_later_call_recovers_one_vanished_call(spark):
    # P, Q and R all fit X best; P was lost first, so Q goes on to Y, and nothing is left for R
    table = [("P", 1, _t(1)), ("Q", 2, _t(2)), ("R", 3, _t(3))]
    calls = [(c, "1", "7", 1, i, seen, _t(20), "vanished") for c, i, seen in table]
    seen = [(c, "1", "7", 1, i, _t(0), _t(20)) for c, i, _ in table] + [("X", "1", "7", 1, 4, _t(5), _t(20)), ("Y", "1", "7", 1, 5, _t(6), _t(20))]
    keys = "call_id string, bus_stop_code string, service_no string, session_no long, bus_index long"
    out = reliability.vanish_recovery(
        spark.createDataFrame(seen, f"{keys}, polled_at timestamp, eta timestamp"),
        spark.createDataFrame(calls, f"{keys}, last_seen_at timestamp, last_eta timestamp, outcome string"))
    assert {r.call_id: r.recovered_call_id for r in out.collect()} == {"P": "X", "Q": "Y", "R": None}


def test_matches_brute_force_over_the_tables(spark, tables_small):
    chain = ReliabilityChain.from_tables(spark, tables_small)
    out = {r.call_id: r for r in reliability.vanish_recovery(chain.observations, chain.calls).collect()}
    firsts = (
        chain.observations.groupBy("call_id", "bus_stop_code", "service_no", "session_no", "bus_index")
        .agg(F.min("polled_at").alias("seen"), F.min_by("eta", "polled_at").alias("eta"))
        .collect()
    )
    calls = chain.calls.collect()
    tol = dt.timedelta(microseconds=DEFAULT_SETTINGS.recovery_tolerance_us)
    vanished = [c for c in calls if c.outcome == "vanished"]
    assert set(out) == {c.call_id for c in vanished}
    by_session = {}
    for f in firsts:
        by_session.setdefault((f.bus_stop_code, f.service_no, f.session_no), []).append(f)
    n_recovered, taken = 0, set()
    for v in sorted(vanished, key=lambda c: (c.last_seen_at, c.bus_index, c.call_id)):
        pool = [
            f for f in by_session.get((v.bus_stop_code, v.service_no, v.session_no), [])
            if v.last_eta is not None and f.eta is not None
            and f.seen > v.last_seen_at and abs(f.eta - v.last_eta) <= tol and f.call_id not in taken
        ]
        best = min(pool, key=lambda f: (f.seen, f.bus_index), default=None)
        row = out[v.call_id]
        assert row.is_recovered == (best is not None), v.call_id
        if best is not None:
            n_recovered += 1
            taken.add(best.call_id)
            assert (row.recovered_call_id, row.reappeared_at) == (best.call_id, best.seen), v.call_id
    assert len(vanished) > 0 and n_recovered > 0
