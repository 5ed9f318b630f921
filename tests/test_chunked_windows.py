"""Windows split into time chunks give exactly the single-window results."""

import pytest

from framecompare import assert_same_rows, rows_of_spark
from kerbside.operators import quality, reliability
from kerbside.plans.chain import ReliabilityChain
from kerbside.settings import Settings


def _outputs(spark, root, settings):
    chain = ReliabilityChain.from_tables(spark, root, settings)
    return {
        "observations": chain.observations,
        "calls": chain.calls,
        "headways": chain.headways,
        "bunching": reliability.bunching(chain.schedule, settings),
        "poll_gaps": quality.poll_gaps(chain.snapshots, settings),
        "polls": chain.polls.drop("_chunk"),
    }


@pytest.fixture(scope="module")
def whole(spark, tables_small):
    return {k: rows_of_spark(v) for k, v in _outputs(spark, tables_small, Settings(window_chunk_us=None)).items()}


@pytest.mark.parametrize("minutes", [5, 13, 60])
def test_chunks_equal_single_windows(spark, tables_small, whole, minutes):
    split = _outputs(spark, tables_small, Settings(window_chunk_us=minutes * 60 * 1_000_000))
    for name, df in split.items():
        assert_same_rows(rows_of_spark(df), whole[name], f"{name} with {minutes}-minute chunks")


def test_rows_stay_where_they_were_dealt(spark, tables_tiny):
    """Only summaries move between tasks, also where they are too large to broadcast."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        chain = ReliabilityChain.from_tables(spark, tables_tiny)
        for table in (chain.polls, chain.sessions):
            lines = table._jdf.queryExecution().executedPlan().toString().splitlines()
            scans = [i for i, line in enumerate(lines) if "Scan ExistingRDD" in line]
            assert len(scans) == 2 and any("SortMergeJoin" in line for line in lines)
            assert not any("Exchange" in line for line in lines[: scans[0]])
            moved = [line for line in lines if "Exchange" in line]
            assert moved and not any("Exchange" in lines[i - 1] for i in scans)
    finally:
        spark.conf.set(limit, before)
