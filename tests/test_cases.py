"""Exact small cases, worked by hand, for functions and operators."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from reelstats import session
from reelstats.functions.calendar import hour_of_day, week_block, weekday
from reelstats.functions.titles import title_year
from reelstats.operators import effects as E
from reelstats.operators import explore as X
from reelstats.operators.histogram import histogram
from reelstats.operators.split import (nested_split, repair_cold_start, split_summary,
                                       stratified_split)
from reelstats.plans import modelling, stages
from reelstats.session import materialize
from reelstats.sources.lines import parse_movie_lines, parse_rating_lines


def test_title_year_reads_by_position(spark):
    titles = ["Alpha (1995)", "2001: Gamma (1968)", "Beta (1995) ", "No Year", "", "Room 12345",
              None, "ab -12)", "ab"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(title_year("title")).collect()]
    assert got == [1995, 1968, None, None, None, 1234, None, -12, None]


@pytest.mark.parametrize("ts,week,wday,hour", [
    (-1, 53, 4, 23), (0, 1, 5, 0), (951825600, 9, 3, 12), (1104537600, 1, 7, 0),
    (1105142399, 1, 6, 23), (1105142400, 2, 7, 0), (1230595200, 53, 3, 0)])
def test_calendar_features_in_utc(spark, ts, week, wday, hour):
    df = spark.createDataFrame([(ts,)], "ts bigint")
    row = df.select(week_block("ts"), weekday("ts"), hour_of_day("ts")).first()
    assert tuple(row) == (week, wday, hour)


def test_calendar_features_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1104537600,)], "ts bigint")
        assert tuple(df.select(week_block("ts"), weekday("ts"), hour_of_day("ts")).first()) \
            == (1, 7, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rating_line_rules(spark):
    # Made-up raw lines covering each rule.
    lines = ["1::10::4.5::838985046", "2::11::3::10", " 3 :: 12 :: 4.0 :: 20 \r",
             "﻿4::13::5::30", "", " \t ", "5::14::4", "6::15::4::1::2", "7::16::0,5::40",
             "8::17::NaN::50", "9::18::5.5::60", "10::19::4::0", "u1::20::3::70",
             "#comment", "11::21::3::4102444800", "12::22::3::4102444799", "13::23::3::70\r\r"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [tuple(r) for r in parse_rating_lines(df)
           .select("_p.userId", "_p.rating", "_p.timestamp", "_p.reason").collect()]
    assert got == [
        (1, 4.5, 838985046, None), (2, 3.0, 10, None), (3, 4.0, 20, None),
        (4, 5.0, 30, None), (None, None, None, "blank"), (None, None, None, "blank"),
        (None, None, None, "fields"), (None, None, None, "fields"),
        (None, None, None, "number"), (None, None, None, "number"),
        (None, None, None, "range"), (None, None, None, "range"),
        (None, None, None, "number"), (None, None, None, "fields"),
        (None, None, None, "range"), (12, 3.0, 4102444799, None),
        (None, None, None, "number")]


def test_movie_line_rules(spark):
    # Made-up catalogue lines.
    lines = ['1::"Quoted" Tale, A (1999)::Drama', "2::A: B (2001)::X|Y::Z", "3::Short",
             " 4 ::T (2000)::G\r", "", "   ", "x5::T::G", "6::::"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [tuple(r) for r in parse_movie_lines(df)
           .select("_p.movieId", "_p.title", "_p.genres", "_p.reason").collect()]
    assert got == [(1, '"Quoted" Tale, A (1999)', "Drama", None),
                   (2, "A: B (2001)", "X|Y::Z", None), (3, "Short", "", None),
                   (4, "T (2000)", "G", None), (None, None, None, "blank"),
                   (None, None, None, "blank"), (None, None, None, "id"),
                   (6, "", "", None)]


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 1.5, 2.0, 6.0]], "v double")
    rows = histogram(df, "v", bins=4).orderBy("bin").collect()
    assert [r.bin for r in rows] == [0, 1, 2, 3]
    assert [round(r.lower, 9) for r in rows] == [-1.0, 1.0, 3.0, 5.0]
    assert [round(r.upper, 9) for r in rows] == [1.0, 3.0, 5.0, 7.0]
    assert [r.n for r in rows] == [2, 2, 0, 1]


def test_histogram_of_equal_values_uses_width_tenth(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    rows = histogram(df, "v", bins=30).collect()
    assert len(rows) == 1 and rows[0].n == 2


def test_repair_moves_rows_with_unseen_keys(spark):
    rows = [(1, 10, False), (2, 11, False), (1, 11, True), (3, 10, True), (1, 12, True),
            (2, 12, True)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, held_out boolean")
    out = repair_cold_start(df).collect()
    held = sorted((r.userId, r.movieId) for r in out if r.held_out)
    assert held == [(1, 11)]
    assert len(out) == 6 and sum(1 for r in out if not r.held_out) == 5


def test_split_summary_rounds_halves_to_even(spark):
    rows = [("validation",)] + [("train",)] * 7
    df = spark.createDataFrame(rows, "split string")
    got = {r.split: r.pct for r in split_summary(df).collect()}
    assert got["validation"] == 12 and got["development"] == 88


def test_stratum_quotas_are_exact(spark):
    df = spark.range(0, 997).select(
        F.col("id").alias("userId"), (F.col("id") % 13).alias("movieId"),
        (F.col("id") * 7).alias("timestamp"),
        ((F.col("id") % 10 + 1) / 2.0).alias("rating"))
    flagged = stratified_split(df, 0.1, "test-salt")
    per = flagged.groupBy("stratum").agg(F.count("*").alias("n"),
                                         F.sum(F.col("held_out").cast("int")).alias("h"))
    for r in per.collect():
        assert r.h == -(-r.n // 10)


def test_quota_may_end_between_equal_rows(spark):
    df = spark.createDataFrame([(1, 2, 3, 4.0)] * 10,
                               "userId long, movieId long, timestamp long, rating double")
    flagged = stratified_split(df, 0.25)
    assert flagged.count() == 10 and flagged.where("held_out").count() == 3


def test_nested_split_writes_the_rows_once(spark):
    rows = spark.range(3000).selectExpr("id % 60 as userId", "id % 70 as movieId", "id as timestamp",
                                        "id % 10 / 2 as rating")
    written = []

    def write(df, kind):
        written.append(df.count())
        return df

    nested_split(rows, materialize=write)
    assert sum(n > 1000 for n in written) == 1, written


def test_split_draws_from_rows_without_titles(spark, tiny_dir, monkeypatch):
    written = {}

    def write(df, kind):
        written[kind] = df.columns
        return materialize(df, kind)

    monkeypatch.setattr(stages, "materialize", write)
    monkeypatch.setattr(stages, "stage", lambda *args, **how: args[4]())
    split = stages.split(spark, tiny_dir)
    assert "rating" in written["split-keys"] and "title" not in written["split-keys"]
    assert {"title", "genres", "hour", "split", "outer_reason"} <= set(split.columns)


def test_draw_hashes_the_rows_once(spark, tiny_dir):
    plan = modelling.stratified_split(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Whole keys are made only for the rows where a stratum's share ends.
    assert "_start" in plan and "substring(md5(" not in plan


def test_distinct_counts_count_null_genres_once(spark):
    df = spark.createDataFrame([(1, 1, "a"), (2, 1, None), (3, 2, None)],
                               "userId bigint, movieId bigint, genres string")
    assert X.distinct_counts(df).first().n_genres == 2


def test_rmse_is_null_when_a_prediction_is_missing(spark):
    df = spark.createDataFrame([(1.0, 3.0), (5.0, 3.0)], "rating double, pred double")
    assert E.rmse(df).first().rmse == pytest.approx(2.0)
    df2 = spark.createDataFrame([(1.0, 3.0), (5.0, None)], "rating double, pred double")
    row = E.rmse(df2).first()
    assert row.rmse is None and row.n_scored == 1 and row.n_rows == 2


def test_null_key_gets_the_null_groups_effect(spark):
    train = spark.createDataFrame([(1, None, 4.0), (2, None, 2.0), (3, 1990, 3.0)],
                                  "movieId bigint, year int, rating double")
    effects = [("item", "movieId"), ("year", "year")]
    fitted = E.fit_effect_chains(train, [E.Chain("c", 0.0)], effects)
    test = spark.createDataFrame([(1, None, 4.0)], "movieId bigint, year int, rating double")
    pred = E.predict(test, fitted, "c").first().pred
    # mu = 3, b_item(1) = 1, b_year(null) = mean of residuals 0 and 0 = 0.
    assert pred == pytest.approx(4.0)


SIGN_ROWS = [(1, 1, "A", 1990, 1, 1, 0, 5.0), (2, 1, "A", 2000, 1, 2, 0, 4.0),
             (3, 1, "B", 2000, 2, 1, 12, 2.0), (1, 2, "A", 1990, 2, 2, 12, 3.0),
             (3, 2, "B", 2000, 1, 1, 12, 4.0), (2, 3, "A", 2000, 2, 2, 0, 1.0),
             (3, 3, "B", 2000, 2, 1, 0, 3.0), (1, 3, "A", 1990, 1, 1, 0, 2.0)]
SIGN_SCHEMA = ("movieId bigint, userId bigint, genres string, year int, week int, wday int, "
               "hour int, rating double")
FIRST_ROW_KEYS = {"item": 1, "user": 1, "genres": "A", "year": 1990, "week": 1, "wday": 1,
                  "hour": 0}


@pytest.mark.parametrize("lam,added_back,expected", [
    (0.0, frozenset(), [0.333333, 0.722222, 0.022222, -0.059259, 0.504444, 0.003704,
                        0.235802]),
    (0.0, E.PLAIN_ADDED_BACK, [0.333333, 0.722222, 0.022222, -0.059259, 0.480741, 0.196000,
                               0.414785]),
    (0.0, E.REGULARIZED_ADDED_BACK, [0.333333, 0.722222, 0.022222, -0.014815, 0.504444,
                                     0.175852, 0.443388]),
    (5.0, frozenset(), [0.125000, 0.252232, 0.002679, 0.076563, 0.288438, 0.058320,
                        0.031968]),
    (5.0, E.REGULARIZED_ADDED_BACK, [0.125000, 0.252232, 0.002679, 0.078571, 0.297986,
                                     0.114041, 0.097745]),
])
def test_residual_signs(spark, lam, added_back, expected):
    train = spark.createDataFrame(SIGN_ROWS, SIGN_SCHEMA)
    fitted = E.fit_effect_chains(train, [E.Chain("c", lam, added_back)])
    assert fitted.mu == pytest.approx(3.0)
    got = []
    for (effect, _), table in zip(fitted.effects, fitted.tables):
        key = FIRST_ROW_KEYS[effect]
        row = table.where(F.col(E.key_col(effect)) == F.lit(key)).first()
        got.append(row[E.b_col(effect, "c")])
    assert got == pytest.approx(expected, abs=1e-6)


def test_later_effects_are_fitted_from_few_rows(spark):
    # No two rows share all their later keys, but each key has few values.
    train = spark.range(8000).selectExpr(
        "id % 50 as movieId", "id % 40 as userId", "string(id % 5) as genres",
        "int(id / 5) % 8 as year", "int(id / 40) % 50 as week", "int(id % 7) as wday",
        "int(id % 24) as hour", "id % 10 / 2 as rating")
    assert train.select("genres", "year", "week", "wday", "hour").distinct().count() == 8000
    written = []

    def write(df, kind):
        written.append((kind, df.count()))
        return df

    E.fit_effect_chains(train, [E.Chain("c")], materialize=write)
    assert len(written) > 7 and max(n for _, n in written) < 4000, written


def test_many_fits_need_no_more_memory_for_movies_than_one(spark, monkeypatch):
    # Room for the sum and count of 50 movies, but not for their effects in twelve fits.
    monkeypatch.setattr(session, "BROADCAST_BYTES", 50 * 8 * 6)
    train = spark.range(2000).selectExpr("id % 50 as movieId", "id % 400 as userId",
                                         "id % 10 / 2 as rating")
    joins = {}

    def write(df, kind):
        df.collect()
        joins[kind] = df._jdf.queryExecution().optimizedPlan().toString()
        return df

    E.fit_effect_chains(train, E.sweep_chains(), E.EFFECTS[:2], materialize=write)
    assert "strategy=broadcast" in joins["effect-user"]


def test_regularized_at_zero_equals_plain_prefix(spark):
    train = spark.createDataFrame(SIGN_ROWS, SIGN_SCHEMA)
    chains = [E.Chain("plain", 0.0, E.PLAIN_ADDED_BACK),
              E.Chain("reg", 0.0, E.REGULARIZED_ADDED_BACK)]
    fitted = E.fit_effect_chains(train, chains)
    scores = {(r.chain, r.depth): r.rmse for r in E.score_chains(train, fitted).collect()}
    for depth in range(0, 4):
        assert scores[("plain", depth)] == pytest.approx(scores[("reg", depth)], abs=1e-12)


def test_target_check_is_strict(spark):
    from reelstats.plans.modelling import TARGET_RMSE
    df = spark.createDataFrame([Row(rmse=0.86490)])
    assert df.select((F.col("rmse") < F.lit(TARGET_RMSE)).alias("met")).first().met is False
