"""Compare a Spark DataFrame with the result of a DuckDB statement.

Rows are compared as multisets: both sides are sorted on every column after
normalising values (decimals and floats to rounded floats, arrays flattened to
tuples), so row order never matters.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, tables_dir: str, tables=("order_lines", "landed_files", "holiday_dates")) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        x = round(float(v), digits)
        return x + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, (dt.datetime, dt.date, str, bool, int)):
        return v
    return v


def _rows(df: pd.DataFrame, digits: int):
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))

    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted(out, key=key)


def _close(a, b, rel, digits=6):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        # Both sides were rounded to `digits` places, so two values that straddle a
        # rounding edge may differ by one unit in the last place.
        return math.isclose(a, b, rel_tol=rel, abs_tol=1.01 * 10.0**-digits)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g, e = _rows(got, digits), _rows(expected, digits)
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, rel, digits)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
