"""Profiles and distributions of the enriched ratings.

Every operator here is one or two hash aggregations with map-side combining, so a hot
movie or user adds rows to a partial aggregate, never to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.calendar import utc_date, utc_month, utc_year
from reelstats.functions.ratings import is_half_star


def group_means(df: DataFrame, keys, value: str = "rating") -> DataFrame:
    """Rows and mean of ``value`` per key combination; a null key is a group of its own."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.avg(value).alias("avg_rating"))


def ranked_group_means(df: DataFrame, key: str, min_count: int = 20000,
                       value: str = "rating") -> DataFrame:
    """Groups with more than ``min_count`` rows, ranked by falling mean.

    Ties go to the smaller key (code-point order, null last). The ranking window runs over
    the aggregated groups only, whose number is bounded by the catalogue, not the ratings.
    """
    kept = group_means(df, key, value).where(F.col("n") > F.lit(min_count))
    w = Window.orderBy(F.col("avg_rating").desc(), F.col(key).asc_nulls_last())
    return kept.withColumn("rank", F.row_number().over(w).cast("int"))


def rating_distribution(df: DataFrame) -> DataFrame:
    return df.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct users, movies and genre strings; a null genres counts as one value.

    Each count is its own aggregation over a distinct projection, which Spark plans as
    partial distinct aggregates rather than one expanded multi-distinct aggregate.
    """
    users = df.select("userId").distinct().agg(F.count(F.lit(1)))
    movies = df.select("movieId").distinct().agg(F.count(F.lit(1)))
    genres = df.select("genres").distinct().agg(F.count(F.lit(1)))
    return df.sparkSession.range(1).select(
        users.scalar().cast("bigint").alias("n_users"),
        movies.scalar().cast("bigint").alias("n_movies"),
        genres.scalar().cast("bigint").alias("n_genres"))


def global_mean(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mu"))


def preview(df: DataFrame, n: int = 10, keys=("userId", "movieId")) -> DataFrame:
    """The ``n`` rows with the smallest keys (a top-k, not a global sort)."""
    return df.orderBy(*keys).limit(n)


def table_profile(df: DataFrame) -> DataFrame:
    """Each column's position, type, row count and null count, from one aggregation pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"_nulls_{i}")
        for i, f in enumerate(fields)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("int").alias("position"),
                 F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("_rows").cast("bigint").alias("n_rows"),
                 F.col(f"_nulls_{i}").cast("bigint").alias("n_nulls"))
        for i, f in enumerate(fields)])))


def half_star_share(df: DataFrame) -> DataFrame:
    """Share of half-star ratings per UTC calendar year of rating."""
    return (df.groupBy(utc_year("timestamp").alias("rating_year"))
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count(F.when(is_half_star("rating"), 1)).alias("n_half"))
            .withColumn("share", F.col("n_half") / F.col("n_ratings")))


def user_activity_profile(df: DataFrame) -> DataFrame:
    """Per user: ratings, mean, half stars, first and last timestamp and active UTC days.

    Active days are counted from a (user, day) pre-aggregation, so the distinct count never
    holds a user's raw rows in one buffer.
    """
    per_day = df.groupBy("userId", utc_date("timestamp").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"),
        F.count(F.when(is_half_star("rating"), 1)).alias("_half"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    return per_day.groupBy("userId").agg(
        F.sum("_n").cast("bigint").alias("n_ratings"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_rating"),
        F.sum("_half").cast("bigint").alias("n_half_stars"),
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"),
        F.count(F.lit(1)).cast("bigint").alias("active_days"))


def item_activity_profile(df: DataFrame) -> DataFrame:
    """Per movie: catalogue attributes, ratings received, mean and first and last timestamp."""
    return df.groupBy("movieId").agg(
        F.first("title").alias("title"), F.first("genres").alias("genres"),
        F.first("year").alias("year"),
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def monthly_rating_volume(df: DataFrame) -> DataFrame:
    """Per UTC month of rating: volume, mean, active users and active movies."""
    month = utc_month("timestamp")
    totals = df.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    users = df.select(month.alias("month"), "userId").distinct() \
        .groupBy("month").agg(F.count(F.lit(1)).alias("n_users"))
    movies = df.select(month.alias("month"), "movieId").distinct() \
        .groupBy("month").agg(F.count(F.lit(1)).alias("n_movies"))
    return totals.join(users, "month").join(movies, "month") \
        .select("month", "n_ratings", "avg_rating", "n_users", "n_movies")
