"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["bus_snapshots", "poll_landing", "reference_records", "reference_pages", "journeys", "lookup_requests"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), 6)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    cols = [c for c in columns]
    out = []
    names = rel.columns
    idx = [names.index(c) for c in cols]
    for r in rel.fetchall():
        out.append(tuple(_norm(r[i]) for i in idx))
    return out


def _sort_key(r: tuple) -> tuple:
    return tuple("" if x is None else str(x) for x in r)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], label: str = "") -> None:
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} SQL rows"
    for i, (x, y) in enumerate(zip(a, b)):
        assert _same(x, y), f"{label}: row {i} differs\n spark {x}\n sql   {y}"


def _same(x, y) -> bool:
    """Equal values; floats may differ by one unit in the sixth decimal place,
    which is what rounding a tie like 5.6453125 can give in two engines."""
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(u, v) for u, v in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=0.0, abs_tol=1.5e-6)
    return x == y
