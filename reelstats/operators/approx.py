"""Approximate profiles with stated error bounds, from mergeable partial aggregates.

Every aggregate here (HyperLogLog++ sketches, quantile summaries, counts) is combined
map-side before the shuffle, so a hot movie holding a large share of rows adds one partial
state per task rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches; well inside a 5% bound.
DISTINCT_RSD = 0.01
# Quantile-summary accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_counts(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users, movies and genre strings; a null genres counts once."""
    return df.agg(
        F.approx_count_distinct("userId", rsd).cast("bigint").alias("n_users"),
        F.approx_count_distinct("movieId", rsd).cast("bigint").alias("n_movies"),
        (F.approx_count_distinct("genres", rsd)
         + F.max(F.col("genres").isNull().cast("int"))).cast("bigint").alias("n_genres"))


def approx_rating_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per movie: exact row count and approximate 25/50/75% rating quantiles."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return df.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("_q")) \
        .select("movieId", "n_ratings", F.col("_q")[0].alias("q25"),
                F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def top_movies(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies with their counts.

    Counts come from a partial hash aggregate, which costs the same as a sketch here
    because the number of movies is bounded by the catalogue, and it has no error; the
    top ``k`` is taken without a global sort.
    """
    counts = df.groupBy("movieId").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("movieId")).limit(k)
