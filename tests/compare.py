"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["flight_messages", "poll_snapshots", "staged_observations", "flight_rollup",
          "country_summary", "hourly_partials", "model_runs"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        return v.tolist()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    if isinstance(v, bytes):
        return v
    return v


def _sort_value(x):
    if x is None:
        return (0, 0.0, "")
    if isinstance(x, bool):
        return (1, float(x), "")
    if isinstance(x, int):
        return (1, float(x), "")
    if isinstance(x, float):
        return (1, float(f"{x:.7g}"), "")
    return (2, 0.0, str(x))


def _key(row):
    return tuple(_sort_value(x) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel=1e-9):
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    a, b = rows_of(spark_df), rows_of(duck_df)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    bad = [(x, y) for x, y in zip(a, b) if not all(same(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:2]}"
