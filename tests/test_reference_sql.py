"""Each query with a plain-SQL statement returns the same rows as that statement."""

import os

import pytest

from framecompare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from kerbside.operators.reference_sql import available, reference_sql
from kerbside.plans import jobs


# The regular small tables, and a copy with nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


# Streamed queries run from their own harness; their statements are checked there.
BATCH = [n for n in available() if not n.startswith("stream_")]


@pytest.mark.parametrize("name", BATCH)
def test_query_matches_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    expected = rows_of_duck(con, reference_sql(name), df.columns)
    assert_same_rows(rows_of_spark(df), expected, name)
