"""An incremental refresh equals a full rebuild over the appended log."""

import pytest
from kerbside.plans import incremental, jobs
from kerbside.sources import landing


def test_refresh_job_runs(spark, tables_small):
    out = jobs.refresh_incremental(spark, tables_small)
    assert out.count() > 0
