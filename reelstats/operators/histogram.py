"""Equal-width histograms of per-group values, with empty bins kept.

Binning rule: with ``lo`` and ``hi`` the least and greatest value, the width is
``w = (hi - lo) / (bins - 1)`` (or 0.1 when all values are equal). Bins are centred on
multiples of ``w`` and closed on the right: a value goes to
``k = max(floor(lo / w + 0.5), ceil(v / w - 0.5 - 1e-8))`` with edges ``(k -/+ 0.5) * w``.
On a log axis the values are log10 of the counts and the reported edges are powers of ten.

``lo`` and ``hi`` enter the plan as scalar subqueries, so the whole histogram is one lazy
plan: the per-group values are aggregated once and the exchange is reused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPSILON = 1e-8


def _bin_index(v: Column, lo: Column, w: Column) -> Column:
    return F.greatest(F.floor(lo / w + 0.5), F.ceil(v / w - 0.5 - EPSILON)).cast("bigint")


def histogram(values: DataFrame, value: str, bins: int = 30, log: bool = False) -> DataFrame:
    """Histogram of column ``value`` of ``values`` (one row per group).

    Returns (bin, lower, upper, n) with one row per bin index from the least to the
    greatest occupied one; ``n`` sums to the number of rows of ``values``.
    """
    v = F.log10(F.col(value)) if log else F.col(value).cast("double")
    vals = values.select(v.alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    w = F.when(hi == lo, F.lit(0.1)).otherwise((hi - lo) / F.lit(bins - 1))
    k_lo = _bin_index(lo, lo, w)
    k_hi = _bin_index(hi, lo, w)
    counts = vals.groupBy(_bin_index(F.col("_v"), lo, w).alias("_k")) \
        .agg(F.count(F.lit(1)).alias("n"))
    spark = values.sparkSession
    # Every bin index between the first and the last occupied one; at most ``bins`` + 1 rows.
    grid = spark.range(1).select(F.explode(F.sequence(k_lo, k_hi)).alias("_k"))
    lower = (F.col("_k") - 0.5) * w
    upper = (F.col("_k") + 0.5) * w
    if log:
        lower, upper = F.pow(F.lit(10.0), lower), F.pow(F.lit(10.0), upper)
    return (grid.join(F.broadcast(counts), "_k", "left")
            .select((F.col("_k") - k_lo).cast("int").alias("bin"),
                    lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def group_count_histogram(df: DataFrame, key: str, bins: int = 30) -> DataFrame:
    """Histogram of log10(rows per ``key`` value); a null key is one group."""
    per_group = df.groupBy(key).agg(F.count(F.lit(1)).alias("_count"))
    return histogram(per_group, "_count", bins=bins, log=True)


def group_mean_histogram(df: DataFrame, key: str, value: str = "rating",
                         bins: int = 30) -> DataFrame:
    """Histogram of the mean ``value`` per ``key`` value."""
    per_group = df.groupBy(key).agg(F.avg(value).alias("_mean"))
    return histogram(per_group, "_mean", bins=bins, log=False)
