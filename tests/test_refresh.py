"""Stored tables that are refreshed in place equal a full rebuild, and readers see whole versions."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from framecompare import assert_same_rows, rows_of_spark
from kerbside.operators import profiles
from kerbside.plans import jobs, refresh
from kerbside.plans.chain import ReliabilityChain
from kerbside.sources import storage
from kerbside.sources.tables import read_table
from kerbside.sources.versions import DAY, DatedTables

NAMES = [refresh.CALLS, refresh.PREDICTIONS, refresh.HEADWAYS, refresh.DAILY]


def rebuilt(log, reference):
    chain = ReliabilityChain(log, reference)
    daily = profiles.service_daily_reliability(chain.calls, chain.schedule)
    return dict(zip([refresh.OBSERVATIONS, *NAMES], [chain.observations, chain.calls, chain.predictions, chain.schedule, daily]))


@pytest.mark.parametrize("late", [False, True])
def test_refresh_equals_a_rebuild(spark, tables_small, late):
    log = read_table(spark, tables_small, "bus_snapshots").where("bus_stop_code < '00020'")
    # a bus without a service number is a bus all the same
    log = log.withColumn("payload", F.when(F.col("bus_stop_code") == "00012", F.regexp_replace("payload", '"ServiceNo": ?"[^"]*"', '"ServiceNo": ""')).otherwise(F.col("payload")))
    log = storage.checkpointed(log)
    reference = read_table(spark, tables_small, "reference_records")
    last = log.agg(F.max("polled_at")).first()[0]
    new = F.col("polled_at") > F.lit(last - dt.timedelta(hours=1))
    if late:  # polls from the middle of running sessions arrive after all others
        new = F.pmod(F.xxhash64("bus_stop_code", "polled_at"), F.lit(9)) == 0
    tables = refresh.ReliabilityTables(spark, storage.new_run_dir(spark, "test-refresh"), reference)
    tables.build(log.where(~new), NAMES)
    before = tables.tables.current()
    old_calls = rows_of_spark(before.read(refresh.CALLS))
    rewritten = tables.refresh(log.where(new), log)
    after = tables.tables.current()
    for name, rows in rebuilt(log, reference).items():
        assert_same_rows(rows_of_spark(after.read(name).select(*rows.columns)), rows_of_spark(rows), name)
    assert refresh.CALLS in rewritten and after.number == before.number + 1
    assert_same_rows(rows_of_spark(before.read(refresh.CALLS)), old_calls, "a reader of the old version")
    assert tables.refresh(log.where(new), log) == {} and tables.tables.current().number == after.number


def test_changes_count_repeated_rows(spark):
    tables = DatedTables(spark, storage.new_run_dir(spark, "test-changes"))
    rows = lambda values: spark.createDataFrame([(a, b, dt.date(2026, 3, day)) for a, b, day in values], f"a string, b double, {DAY} date")
    first = tables.current()
    first.replace("t", rows([("x", 1.0, 1), ("x", 1.0, 1), ("y", None, 1), ("z", 2.0, 2), ("w", 3.0, 3)]), [])
    first.commit()
    old, new = tables.current(), tables.current()
    new.replace("t", rows([("x", 1.0, 1), ("y", None, 1), ("y", None, 1), ("v", 1e-12, 4)]), ["2026-03-01", "2026-03-03"])
    assert tables.current().days("t").keys() == {"2026-03-01", "2026-03-02", "2026-03-03"}  # not committed yet
    new.commit()
    assert tables.current().days("t").keys() == {"2026-03-01", "2026-03-02", "2026-03-04"}
    assert [tuple(r) for r in refresh.changes(old, tables.current(), ["t"]).collect()] == [("t", 5, 3, 2, 2)]
    assert refresh.changed_days(rows([("x", None, 1), ("y", 1.0, 2)]), rows([("x", None, 1), ("y", 1.0, 2), ("y", 1.0, 2)])) == {"2026-03-02"}


def test_report_counts_rows_as_two_rebuilds_differ(spark, tables_small):
    """Every row of both rebuilds, counted one by one."""
    reference = read_table(spark, tables_small, "reference_records")
    states = [rebuilt(log, reference) for log in (read_table(spark, tables_small, "bus_snapshots"), storage.checkpointed(jobs.append_snapshots(spark, tables_small)))]
    expected = set()
    for name in states[0]:
        old, new = (Counter(rows_of_spark(state[name])) for state in states)
        kept = (old & new).total()
        expected.add((name, new.total(), kept, new.total() - kept, old.total() - kept))
    assert {tuple(row) for row in jobs.refresh_reliability_tables(spark, tables_small).collect()} == expected
