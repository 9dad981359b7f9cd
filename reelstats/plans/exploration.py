"""Jobs that build and profile the enriched ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import approx as AP
from reelstats.operators import explore as X
from reelstats.operators import histogram as H
from reelstats.operators import smoothing as SM
from reelstats.plans import stages

# Genre strings are ranked only above this many ratings.
GENRES_MIN_COUNT = 20000


def enrich_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned ratings with title, genres, production year and UTC week, weekday and hour."""
    return stages.enriched(spark, base_dir)


def preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return X.preview(stages.enriched(spark, base_dir), n)


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.distinct_counts(stages.enriched(spark, base_dir))


def global_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.global_mean(stages.enriched(spark, base_dir))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.rating_distribution(stages.enriched(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.table_profile(stages.enriched(spark, base_dir))


def avg_by_genres(spark: SparkSession, base_dir: str, min_count: int = GENRES_MIN_COUNT
                  ) -> DataFrame:
    """Genre strings with more than ``min_count`` ratings, ranked by mean rating."""
    ranked = X.ranked_group_means(stages.enriched(spark, base_dir), "genres", min_count)
    return ranked.select("genres", "n", "avg_rating", "rank")


def _means(spark: SparkSession, base_dir: str, *keys: str) -> DataFrame:
    return X.group_means(stages.enriched(spark, base_dir), list(keys)) \
        .select(*keys, "n", "avg_rating")


def avg_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return _means(spark, base_dir, "year")


def avg_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return _means(spark, base_dir, "week")


def avg_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return _means(spark, base_dir, "wday")


def avg_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return _means(spark, base_dir, "hour")


def genres_year_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return _means(spark, base_dir, "genres", "year")


def weekday_hour_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return _means(spark, base_dir, "wday", "hour")


def hist_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.group_count_histogram(stages.enriched(spark, base_dir), "userId")


def hist_item_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.group_count_histogram(stages.enriched(spark, base_dir), "movieId")


def hist_genres_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.group_count_histogram(stages.enriched(spark, base_dir), "genres")


def hist_year_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.group_count_histogram(stages.enriched(spark, base_dir), "year")


def hist_user_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.group_mean_histogram(stages.enriched(spark, base_dir), "userId")


def hist_item_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.group_mean_histogram(stages.enriched(spark, base_dir), "movieId")


def half_star_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.half_star_share(stages.enriched(spark, base_dir))


def user_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.user_activity_profile(stages.enriched(spark, base_dir))


def item_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.item_activity_profile(stages.enriched(spark, base_dir)).select(
        "movieId", "title", "genres", "year", "n_ratings", "avg_rating", "first_ts", "last_ts")


def monthly_rating_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.monthly_rating_volume(stages.enriched(spark, base_dir))


def smoothed_trends(spark: SparkSession, base_dir: str, span: float = 0.75) -> DataFrame:
    """Local quadratic trend of mean rating against year, week, weekday and hour."""
    return SM.smoothed_trends(stages.enriched(spark, base_dir), span=span)


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_distinct_counts(stages.enriched(spark, base_dir))


def approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.approx_rating_quantiles(stages.enriched(spark, base_dir))


def approx_top_movies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return AP.top_movies(stages.enriched(spark, base_dir), k)
