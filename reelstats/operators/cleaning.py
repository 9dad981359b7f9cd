"""Cleaning and data-quality reports for the raw ratings and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.ratings import on_grid, timestamp_ok
from reelstats.functions.titles import title_year

# Ratings that one task of the cleaning holds at once.
TASK_RATINGS = 3_700_000


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with both keys, a rating on the half-star grid and an accepted timestamp."""
    return ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                         & on_grid("rating") & timestamp_ok("timestamp"))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """One valid current rating per (userId, movieId).

    Rows with a null key, a rating off the half-star grid or a timestamp outside the accepted
    range are dropped. Of the rest, the latest timestamp wins and, on a tie, the greatest
    rating. The winner is packed into one bigint (timestamp * 16 + stars * 2), so the
    reduction is a plain hash aggregate.

    Few pairs repeat, so rows are dealt out before they are reduced, in parts that fit in
    memory. A part has all ratings of a movie by a share of its users, which spreads a hot movie
    over many parts. Sorted by movie, tables with its title and genres stay small.
    """
    parts = max(ratings.sparkSession.sparkContext.defaultParallelism,
                ratings.count() // TASK_RATINGS + 1)
    packed = F.col("timestamp") * 16 + (F.col("rating") * 2).cast("bigint")
    share = F.pmod(F.xxhash64("userId"), F.lit(parts // 10 + 1))
    best = (valid_ratings(ratings)
            .select("userId", "movieId", packed.alias("_packed"), share.alias("_share"))
            .repartition(parts, "movieId", "_share")
            .groupBy("userId", "movieId", "_share").agg(F.max("_packed").alias("_packed"))
            .sortWithinPartitions("movieId"))
    return best.select(
        "userId", "movieId",
        (F.pmod(F.col("_packed"), F.lit(16)) / 2.0).alias("rating"),
        F.floor(F.col("_packed") / 16).cast("bigint").alias("timestamp"))


def one_row_per_movie(movies: DataFrame) -> DataFrame:
    """Reduce the catalogue to one row per movieId: smallest title, then smallest genres.

    Nulls sort last and strings compare by code point. The catalogue is small next to the
    ratings and a movie has few rows, so a window per movieId is cheap.
    """
    w = Window.partitionBy("movieId").orderBy(F.col("title").asc_nulls_last(),
                                              F.col("genres").asc_nulls_last())
    return (movies.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count raw ratings rows breaking each data-quality rule; all six rules are reported.

    Unknown movies are found by aggregating ratings per movie before the anti join, so a
    hot movie costs one row in the join, not a skewed partition.
    """
    known = movies.select("movieId").where(F.col("movieId").isNotNull())
    unknown = (ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("_n"))
               .join(known, "movieId", "left_anti")
               .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_unknown")))
    distinct_rows = ratings.select("userId", "movieId", "rating", "timestamp").distinct() \
        .agg(F.count(F.lit(1)).alias("_distinct_rows"))
    distinct_pairs = ratings.select("userId", "movieId").distinct() \
        .agg(F.count(F.lit(1)).alias("_distinct_pairs"))
    counts = ratings.agg(
        F.count(F.when(F.col("rating").isNull(), 1)).alias("null_rating"),
        F.count(F.when(F.col("rating").isNotNull() & ~on_grid("rating"), 1)).alias("off_grid"),
        F.count(F.when(F.col("timestamp").isNull() | ~timestamp_ok("timestamp"), 1))
        .alias("bad_timestamp"),
        F.count(F.lit(1)).alias("_rows"))
    rows = counts.select(
        "null_rating", "off_grid", "bad_timestamp",
        unknown.scalar().alias("unknown_movie"),
        (F.col("_rows") - distinct_rows.scalar()).alias("repeated_row"),
        (F.col("_rows") - distinct_pairs.scalar()).alias("repeated_pair"))
    issues = ["null_rating", "off_grid", "bad_timestamp", "unknown_movie", "repeated_row",
              "repeated_pair"]
    return rows.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("issue"), F.col(name).cast("bigint").alias("n_rows"))
        for name in issues])))


def duplicate_ratings_report(ratings: DataFrame) -> DataFrame:
    """(userId, movieId) pairs on more than one ratings row, with how they differ."""
    per_row = ratings.groupBy("userId", "movieId", "rating", "timestamp") \
        .agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("userId", "movieId")
            .agg(F.sum("_copies").alias("n_rows"),
                 F.count_distinct("rating").alias("n_values"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"),
                 F.count(F.lit(1)).alias("_distinct"))
            .where(F.col("n_rows") >= 2)
            .select("userId", "movieId", F.col("n_rows").cast("bigint"),
                    F.col("n_values").cast("bigint"), "first_ts", "last_ts",
                    (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("exact_copies")))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalogue, with how often and when they were rated.

    Ratings are aggregated per movie first (map-side combined), so only one row per rated
    movie meets the catalogue in the anti join.
    """
    per_movie = ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    catalogue_ids = movies.select("movieId").where(F.col("movieId").isNotNull())
    return per_movie.join(catalogue_ids, "movieId", "left_anti") \
        .select("movieId", "n_ratings", "first_ts", "last_ts")


def catalogue_issues(movies: DataFrame) -> DataFrame:
    """One row per (movieId, issue) for repeated ids, missing or untidy titles and genres."""
    year = title_year("title")
    flags = movies.groupBy("movieId").agg(
        (F.count(F.lit(1)) > 1).alias("duplicate_id"),
        F.max(F.col("title").isNull()).alias("null_title"),
        F.max(F.col("title").isNotNull() & year.isNull()).alias("no_year"),
        F.max(F.col("title").rlike(r"^[ \t]|[ \t]$")).alias("untrimmed"),
        F.max(F.col("genres").isNull() | (F.col("genres") == "")
              | (F.col("genres") == "(no genres listed)")).alias("no_genres"))
    names = ["duplicate_id", "null_title", "no_year", "untrimmed", "no_genres"]
    return (flags.select("movieId", F.inline(F.array(*[
        F.struct(F.lit(n).alias("issue"), F.coalesce(F.col(n), F.lit(False)).alias("_on"))
        for n in names])))
        .where("_on").drop("_on"))
