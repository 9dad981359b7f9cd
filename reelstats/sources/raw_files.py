"""Folders of raw rating files: text files with one rating per line, and zip archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.session import materialize, raw_path

TEXT_FILES = "*.dat"
ZIP_FILES = "*.zip"


def _files(spark: SparkSession, names: str):
    return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", names)


def _source(spark: SparkSession, folder: str) -> Column:
    """A file's path below the folder; Spark gives file paths percent-encoded."""
    root = raw_path(spark, folder).rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    below = F.substring(path, F.instr(path, root) + F.length(F.lit(root)), F.length(path))
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def text_lines(spark: SparkSession, folder: str, names: str = TEXT_FILES) -> DataFrame:
    """(source, line_no, line) for every line of the text files in a folder and below it.

    Only a line feed ends a line. Spark reads a long file in blocks, each in one task and in
    order; a line's number is its place in the block after the lines of earlier blocks.
    """
    lines = materialize(_files(spark, names).option("lineSep", "\n").text(folder).select(
        _source(spark, folder).alias("source"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), "text-lines")
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = materialize(
        lines.groupBy("source", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"),
        "text-blocks")
    return lines.join(blocks, ["source", "block"]).select(
        "source", (F.col("place") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")


def zip_files(spark: SparkSession, folder: str, names: str = ZIP_FILES) -> DataFrame:
    """(path, content) of the zip archives in a folder and below it, paths relative to it."""
    return _files(spark, names).format("binaryFile").load(folder).select(
        _source(spark, folder).alias("path"), "content")
