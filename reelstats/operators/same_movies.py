"""Movies that the catalogue lists under several ids, and their ratings under one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.titles import title_year
from reelstats.operators.cleaning import one_row_per_movie


def same_movies(movies: DataFrame) -> DataFrame:
    """Ids with equal titles that name a year: (movieId, kept_id), the smallest being kept.

    Blanks around a title don't count. Ids that stand alone have no row.
    """
    titles = one_row_per_movie(movies).where("movieId is not null").select(
        "movieId", F.trim("title").alias("name")).where(title_year("name").isNotNull())
    groups = titles.groupBy("name").agg(F.min("movieId").alias("kept_id"),
                                        F.count(F.lit(1)).alias("n")).where("n > 1")
    return titles.join(groups, "name").select("movieId", "kept_id")


def under_one_id(ratings: DataFrame, same: DataFrame) -> DataFrame:
    """Ratings under the kept ids, with the id they were given under as ``source_id``.

    Of a user's ratings of one movie the latest stays, then the highest, then that of the
    smallest id. Only ratings of movies with several ids are grouped.
    """
    latest = F.max(F.struct("timestamp", "rating", (-F.col("movieId")).alias("_id"))).alias("_b")
    merged = (ratings.join(same, "movieId").groupBy("userId", "kept_id").agg(latest)
              .select("userId", F.col("kept_id").alias("movieId"), "_b.rating", "_b.timestamp",
                      (-F.col("_b._id")).alias("source_id")))
    return (ratings.join(same, "movieId", "left_anti")
            .select("userId", "movieId", "rating", "timestamp", F.col("movieId").alias("source_id"))
            .unionByName(merged))
