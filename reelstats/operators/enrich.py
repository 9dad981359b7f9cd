"""Attach catalogue attributes and derive the production year and UTC calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.calendar import hour_of_day, week_block, weekday
from reelstats.functions.titles import title_year
from reelstats.operators.cleaning import one_row_per_movie
from reelstats.session import broadcast_if_small

ENRICHED_COLUMNS = ["userId", "movieId", "rating", "timestamp", "title", "genres", "year",
                    "week", "wday", "hour"]
# About the size in memory of a movie with its title and genres.
MOVIE_BYTES = 120


def join_items(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join of ratings to the catalogue as delivered.

    Ratings of unknown movies keep null title and genres; repeated catalogue ids multiply
    rows. The join key is skewed (one movie can hold a large share of ratings), which the
    adaptive skew-join handling splits; a small catalogue is broadcast by size.
    """
    return ratings.join(movies.select("movieId", "title", "genres"), "movieId", "left") \
        .select("userId", "movieId", "rating", "timestamp", "title", "genres")


def with_title_year(movies: DataFrame) -> DataFrame:
    """Each catalogue row with its positional production year."""
    return movies.select("movieId", "title", title_year("title").alias("year"))


def with_time_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Append the UTC week block, weekday and hour of ``ts``."""
    return df.withColumns({"week": week_block(ts), "wday": weekday(ts),
                           "hour": hour_of_day(ts)})


def enrich_ratings(clean: DataFrame, movies: DataFrame, materialize=None) -> DataFrame:
    """The analysis table: cleaned ratings with title, genres, year, week, weekday and hour.

    The catalogue is first reduced to one row per movie, so the join never multiplies
    ratings. Features are computed in one projection after the join. With
    ``materialize(df, kind)`` the reduced catalogue is written first. Up to about a million
    movies it is then broadcast, and the ratings stay where they are. Beyond that, Spark splits a
    movie with very many ratings only where it joins tables as they were shuffled.
    Further columns of ``clean`` come last.
    """
    items = one_row_per_movie(movies).select(
        "movieId", "title", "genres", title_year("title").alias("year"))
    if materialize is not None:
        items = broadcast_if_small(materialize(items, "items"), MOVIE_BYTES)
    joined = clean.join(items, "movieId", "left")
    further = [c for c in clean.columns if c not in ENRICHED_COLUMNS]
    return with_time_features(joined).select(*ENRICHED_COLUMNS, *further)
