"""One movie with most of the ratings is split among tasks, and small threshold cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.operators import effects as E
from reelstats.operators import explore, split
from reelstats.operators.enrich import enrich_ratings
from reelstats.plans import modelling, stages
from reelstats.session import materialize

SPLITTING = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.shuffle.partitions": "16"}


@pytest.fixture()
def splitting(spark):
    before = {k: spark.conf.get(k, None) for k in SPLITTING}
    for k, v in SPLITTING.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def hot_ratings(spark):
    """Two thirds of the rows rate movie 7."""
    ids = spark.range(0, 60_000, 1, 8)
    return ids.select(F.col("id").alias("userId"),
                      F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 500).alias("movieId"),
                      (F.col("id") % 5 + 1).cast("double").alias("rating"),
                      (F.col("id") * 1000 + 1).alias("timestamp"))


def final_plan(df) -> str:
    df.foreach(lambda row: None)
    out = df._jdf.queryExecution()
    out.toRdd().count()
    return out.executedPlan().toString()


def test_enrichment_splits_a_hot_movie(spark, splitting):
    movies = spark.range(500).selectExpr("id as movieId", "'A (1990)' as title", "'x' as genres")
    enriched = enrich_ratings(hot_ratings(spark), movies, materialize)
    assert "skew=true" in final_plan(enriched)


def test_repair_splits_a_hot_movie(spark, splitting):
    flagged = materialize(hot_ratings(spark).withColumn("held_out", F.col("userId") % 7 > 0), "draw")
    repaired = split.repair_cold_start(flagged, materialize=materialize)
    assert "skew=true" in final_plan(repaired)


def test_ranked_means_need_more_than_the_threshold(spark):
    sizes = {"a": 20_000, "b": 20_001, "c": 20_001, None: 20_001, "d": 20_001}
    groups = spark.createDataFrame([(k, n, 4.0 if k == "d" else 3.0) for k, n in sizes.items()],
                                   "genres string, n int, rating double")
    rows = groups.select("genres", "rating", F.explode(F.sequence(F.lit(1), "n")))
    ranked = explore.ranked_group_means(rows, "genres").orderBy("rank").collect()
    assert [(r["rank"], r["genres"], r["n"], r["avg_rating"]) for r in ranked] == [
        (1, "d", 20_001, 4.0), (2, "b", 20_001, 3.0), (3, "c", 20_001, 3.0), (4, None, 20_001, 3.0)]


def test_target_must_be_beaten(spark, tiny_dir):
    rmse = modelling.final_validation(spark, tiny_dir).first()["rmse"]
    if rmse is None:
        rmse = 0.0
    met = [modelling.target_check(spark, tiny_dir, rmse + more).first()["met"] for more in (0, 1e-6)]
    assert met in ([False, True], [None, None])


def test_saved_model_predicts_the_same(spark, tiny_dir, scratch):
    modelling.final_validation(spark, tiny_dir, f"{scratch}/model")
    rows = stages.side(spark, tiny_dir, "validation", "train")
    fitted = stages.final_model(spark, tiny_dir)
    loaded = modelling.saved_model(spark.newSession(), tiny_dir, f"{scratch}/model")
    assert loaded.mu == fitted.mu

    def predictions(model):
        return sorted(E.predict(rows, model, "final").select("userId", "movieId", "pred").collect(),
                      key=lambda r: (r[0], r[1]))
    assert predictions(loaded) == predictions(fitted)
