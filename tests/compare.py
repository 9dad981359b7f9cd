"""Helpers that compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["ratings", "movies", "rating_lines", "rating_drops", "movie_lines"]


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, (pd.Timestamp,)):
        return v.isoformat()
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (1, str(v)) for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_normal(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, tol: float = 1e-9) -> str | None:
    """None when equal as bags of rows (floats within ``tol``), else a description."""
    if list(spark_df.columns) != list(duck_df.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}"
    if len(spark_df) != len(duck_df):
        return f"row counts differ: {len(spark_df)} vs {len(duck_df)}"
    a, b = rows_of(spark_df), rows_of(duck_df)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if x is not None or y is not None:
                    return f"row {i}: {ra} vs {rb}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                    return f"row {i}: {ra} vs {rb}"
            elif x != y and str(x) != str(y):
                return f"row {i}: {ra} vs {rb}"
    return None
