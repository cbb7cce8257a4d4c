"""Row comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = (
    "loan_ledger",
    "seasoned_loans",
    "trip_records",
    "vendor_registry",
    "payment_codes",
    "trip_feed",
    "trip_feed_files",
)


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return value
    if isinstance(value, pd.Timestamp):
        value = value.tz_localize(None) if value.tzinfo else value
        return value.to_pydatetime()
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for record in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in record))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.date) or isinstance(b, datetime.date):
        if type(a) is not type(b):
            return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same multiset of rows, floats compared with a relative tolerance."""
    columns = list(spark_df.columns)
    assert set(columns) == set(duck_df.columns), f"columns differ: {columns} vs {list(duck_df.columns)}"
    left = sorted(_rows(spark_df, columns), key=_sort_key)
    right = sorted(_rows(duck_df, columns), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row differs:\n spark {a}\n duckdb {b}"
