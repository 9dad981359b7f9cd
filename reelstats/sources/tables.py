"""Typed readers for the rating tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and types of each input table, in table order.
SCHEMAS = {
    "ratings": [("userId", "bigint"), ("movieId", "bigint"), ("rating", "double"),
                ("timestamp", "bigint")],
    "movies": [("movieId", "bigint"), ("title", "string"), ("genres", "string")],
    "rating_lines": [("file", "string"), ("line_no", "bigint"), ("line", "string")],
    "movie_lines": [("file", "string"), ("line_no", "bigint"), ("line", "string")],
    "archives": [("path", "string"), ("modificationTime", "timestamp"), ("length", "bigint"),
                 ("content", "binary")],
}
SCHEMAS["late_archives"] = SCHEMAS["archives"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table and project it to its declared columns and types."""
    df = spark.read.parquet(table_path(base_dir, name))
    cols = SCHEMAS.get(name)
    if cols is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings")


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_lines")


def movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_lines")


def archives(spark: SparkSession, base_dir: str, name: str = "archives") -> DataFrame:
    return read_table(spark, base_dir, name)
