"""Local quadratic (LOESS-style) trends of group means.

For each series the points are (x, mean rating) for every non-null value x of a key, each
point counted once. The fit at a point x0 uses h, the distance to its q-th nearest point
(q = floor(span * n), x0 itself included), scaled offsets u = (x - x0) / h, tricube weights
(1 - |u|^3)^3 for |u| < 1, and a weighted least-squares quadratic in u; the fitted value is
the intercept. A singular system or h = 0 gives null.

The heavy work -- one aggregation over all ratings per series -- runs in Spark. The points
of a series are bounded by the domain of its key (53 weeks, 7 days, 24 hours, at most
about eleven thousand four-character years), so each series is fitted in one Python task
with ``applyInPandas``, never a group whose size grows with the ratings.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import ship_by_value

SERIES = ["year", "week", "wday", "hour"]
OUTPUT_SCHEMA = "series string, x int, avg_rating double, fitted double"

ship_by_value(sys.modules[__name__])


def loess_fit(x: np.ndarray, y: np.ndarray, span: float = 0.75) -> np.ndarray:
    """Fitted value at every point of (x, y); NaN where the local system is singular."""
    n = len(x)
    out = np.full(n, np.nan)
    q = int(np.floor(span * n))
    if q < 1:
        return out
    for i, x0 in enumerate(x):
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        if h <= 0:
            continue
        u = (x - x0) / h
        w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
        design = np.column_stack([np.ones(n), u, u * u])
        a = design.T @ (design * w[:, None])
        if np.linalg.matrix_rank(a) < 3:
            continue
        b = design.T @ (w * y)
        out[i] = np.linalg.solve(a, b)[0]
    return out


def _fit_series(span: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x").reset_index(drop=True)
        fitted = loess_fit(pdf["x"].to_numpy(dtype=float), pdf["avg_rating"].to_numpy(), span)
        return pd.DataFrame({"series": pdf["series"], "x": pdf["x"].astype("int32"),
                             "avg_rating": pdf["avg_rating"],
                             "fitted": pd.Series(fitted).where(~np.isnan(fitted), None)})
    return fit


def series_points(df: DataFrame, series=SERIES, value: str = "rating") -> DataFrame:
    """(series, x, avg_rating) for every non-null value of every series key."""
    parts = [df.where(F.col(s).isNotNull()).groupBy(F.col(s).cast("int").alias("x"))
             .agg(F.avg(value).alias("avg_rating")).select(F.lit(s).alias("series"), "x",
                                                           "avg_rating")
             for s in series]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def smoothed_trends(df: DataFrame, series=SERIES, span: float = 0.75) -> DataFrame:
    return series_points(df, series).groupBy("series").applyInPandas(
        _fit_series(span), OUTPUT_SCHEMA)
