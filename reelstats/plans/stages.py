"""Shared, written stages of the rating analysis, built once per session and input folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.cleaning import clean_ratings
from reelstats.operators.effects import (EFFECTS, REGULARIZED_ADDED_BACK, Chain,
                                         fit_effect_chains, score_chains, sweep_chains)
from reelstats.operators.enrich import enrich_ratings
from reelstats.operators.split import nested_split
from reelstats.session import materialize, memo, shared_folder, source_signature, stage
from reelstats.sources import tables as T

RATINGS = ("ratings",)
RATINGS_MOVIES = ("ratings", "movies")
# Penalty and depth of the final model: item, user, genres and year effects at lambda 5.
FINAL_LAMBDA = 5.0
FINAL_DEPTH = 4


def store_folder(spark: SparkSession, base_dir: str, kind: str) -> str:
    """A store that later sessions find again, as long as the tables that seed it stay."""
    folder = base_dir if ":/" in base_dir else os.path.abspath(base_dir)
    seed = repr((folder, source_signature(spark, base_dir, ("ratings", "movies"))))
    digest = hashlib.sha1(seed.encode("utf-8")).hexdigest()[:16]
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    return f"{root.rstrip('/')}/reelstats-stores/{kind}-{digest}"


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(spark, base_dir, "clean", RATINGS,
                 lambda: clean_ratings(T.ratings(spark, base_dir)))


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(spark, base_dir, "enriched", RATINGS_MOVIES,
                 lambda: enrich_ratings(clean(spark, base_dir), T.movies(spark, base_dir),
                                        materialize))


def split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nested split, written partitioned by ``split`` so each side is read alone.

    The draws go by the ratings alone, so these are split first and enriched as they are written.
    """
    return stage(spark, base_dir, "split", RATINGS_MOVIES,
                 lambda: enrich_ratings(
                     nested_split(clean(spark, base_dir), materialize=materialize),
                     T.movies(spark, base_dir), materialize),
                 partition_by=("split",), n_parts=3)


def side(spark: SparkSession, base_dir: str, *names: str) -> DataFrame:
    df = split(spark, base_dir)
    return df.where(F.col("split").isin(list(names)))


def sweep_fit(spark: SparkSession, base_dir: str):
    """Effects of the plain chain and of every penalty of the grid, fitted on train."""
    return memo(spark, base_dir, "sweep-fit", RATINGS_MOVIES, lambda: fit_effect_chains(
        side(spark, base_dir, "train"), sweep_chains(), EFFECTS, materialize=materialize))


def sweep_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of every chain at every depth, from one scoring pass."""
    return stage(spark, base_dir, "sweep-scores", RATINGS_MOVIES, lambda: score_chains(
        side(spark, base_dir, "test"), sweep_fit(spark, base_dir)))


def regularized_fit(spark: SparkSession, base_dir: str, lam: float, on: tuple[str, ...],
                    depth: int):
    chain = Chain("final", float(lam), REGULARIZED_ADDED_BACK)
    return memo(spark, base_dir, "regularized-fit", RATINGS_MOVIES, lambda: fit_effect_chains(
        side(spark, base_dir, *on), [chain], EFFECTS[:depth], materialize=materialize),
        params=(float(lam), on, depth))


def final_model(spark: SparkSession, base_dir: str, lam: float = FINAL_LAMBDA,
                depth: int = FINAL_DEPTH):
    """The chosen model refitted on all development rows (train plus test)."""
    return regularized_fit(spark, base_dir, lam, ("train", "test"), depth)


def full_model(spark: SparkSession, base_dir: str):
    """The chosen model fitted on all enriched ratings, for use once it has been validated."""
    chain = Chain("final", FINAL_LAMBDA, REGULARIZED_ADDED_BACK)
    return memo(spark, base_dir, "full-fit", RATINGS_MOVIES, lambda: fit_effect_chains(
        enriched(spark, base_dir), [chain], EFFECTS[:FINAL_DEPTH], materialize=materialize))
