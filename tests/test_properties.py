"""Laws and bounds of the jobs, checked against brute-force computations."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelstats.operators.smoothing import loess_fit
from reelstats.operators.split import nested_split, stratified_split
from reelstats.plans import exploration, modelling, stages


def test_approx_distinct_counts_within_five_percent(spark, tiny_dir):
    got = exploration.approx_distinct_counts(spark, tiny_dir).first()
    exact = exploration.distinct_counts(spark, tiny_dir).first()
    for field in ("n_users", "n_movies", "n_genres"):
        assert abs(got[field] - exact[field]) <= 0.05 * exact[field]


def test_approx_quantiles_are_ranked_values(spark, tiny_dir):
    got = {r.movieId: r for r in exploration.approx_rating_quantiles(spark, tiny_dir).collect()}
    pdf = stages.enriched(spark, tiny_dir).select("movieId", "rating").toPandas()
    for movie, group in pdf.groupby("movieId"):
        values = np.sort(group["rating"].to_numpy())
        n = len(values)
        row = got[movie]
        assert row.n_ratings == n
        assert row.q25 <= row.q50 <= row.q75
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) > 0
            assert min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_approx_top_movies_bounds(spark, tiny_dir):
    top = exploration.approx_top_movies(spark, tiny_dir).collect()
    counts = stages.enriched(spark, tiny_dir).groupBy("movieId").count().toPandas()
    n = int(counts["count"].sum())
    exact = dict(zip(counts.movieId, counts["count"]))
    kth = sorted(exact.values(), reverse=True)[9]
    assert len(top) <= 10
    for r in top:
        assert abs(r.est_count - exact[r.movieId]) <= 0.001 * n
        assert exact[r.movieId] >= kth - 0.002 * n
    returned = {r.movieId for r in top}
    for movie, c in exact.items():
        if c > kth + 0.002 * n:
            assert movie in returned


def _dense_joint_effects(pdf, lam):
    items = {k: i for i, k in enumerate(sorted(pdf.movieId.unique()))}
    users = {k: i + len(items) for i, k in enumerate(sorted(pdf.userId.unique()))}
    size = len(items) + len(users)
    a = np.eye(size) * lam
    b = np.zeros(size)
    mu = pdf.rating.mean()
    for u, i, r in pdf[["userId", "movieId", "rating"]].itertuples(index=False):
        x, y = items[i], users[u]
        a[x, x] += 1
        a[y, y] += 1
        a[x, y] += 1
        a[y, x] += 1
        b[x] += r - mu
        b[y] += r - mu
    sol = np.linalg.solve(a, b)
    return ({k: sol[v] for k, v in items.items()}, {k: sol[v] for k, v in users.items()})


def test_joint_effects_match_dense_solve(spark, tiny_dir):
    out = modelling.effects_backfitting(spark, tiny_dir).collect()
    train = stages.side(spark, tiny_dir, "train").select("userId", "movieId", "rating")
    items, users = _dense_joint_effects(train.toPandas(), 5.0)
    assert len(out) == len(items) + len(users)
    for r in out:
        want = items[r.key] if r.effect == "item" else users[r.key]
        assert abs(r.b - want) < 1e-6


def test_loess_reproduces_a_quadratic():
    x = np.arange(0, 30, dtype=float)
    y = 2.0 - 0.3 * x + 0.05 * x * x
    assert np.allclose(loess_fit(x, y), y, atol=1e-9)


def test_loess_singular_or_too_few_points_give_nan():
    assert np.isnan(loess_fit(np.array([1.0]), np.array([2.0]))).all()
    assert np.isnan(loess_fit(np.array([1.0, 2.0]), np.array([2.0, 3.0]))).all()


def test_smoothed_trends_match_per_series_means(spark, tiny_dir):
    out = exploration.smoothed_trends(spark, tiny_dir).toPandas()
    enriched = stages.enriched(spark, tiny_dir).toPandas()
    for series in ("year", "week", "wday", "hour"):
        part = out[out.series == series].sort_values("x")
        means = enriched.dropna(subset=[series]).groupby(series)["rating"].mean()
        assert list(part.x) == [int(v) for v in means.index]
        assert np.allclose(part.avg_rating.to_numpy(), means.to_numpy())
        fitted = loess_fit(means.index.to_numpy(dtype=float), means.to_numpy())
        got = part.fitted.to_numpy(dtype=float)
        assert np.allclose(np.nan_to_num(got, nan=-9), np.nan_to_num(fitted, nan=-9))


def test_factor_model_beats_the_mean(spark, tiny_dir):
    row = modelling.matrix_factorization(spark, tiny_dir).first()
    board = {r.model: r.rmse for r in modelling.model_leaderboard(spark, tiny_dir).collect()}
    assert row.n_scored == row.n_rows
    assert row.rmse <= 0.95 * board[1]


def test_split_laws(spark, tiny_dir):
    df = modelling.nested_split(spark, tiny_dir)
    enriched = stages.enriched(spark, tiny_dir)
    assert df.count() == enriched.count()
    assert df.select("userId", "movieId").distinct().count() == enriched.count()
    train = df.where("split = 'train'")
    dev = df.where("split <> 'validation'")
    for held, kept in ((df.where("split = 'test'"), train),
                       (df.where("split = 'validation'"), dev)):
        assert held.join(kept.select("userId").distinct(), "userId", "left_anti").count() == 0
        assert held.join(kept.select("movieId").distinct(), "movieId", "left_anti").count() == 0


def _brute_force_draw(rows, p, salt):
    """Held-out (userId, movieId, timestamp) triples by sorting each stratum in full."""
    ratings = np.array([r[3] for r in rows], dtype=float)
    breaks = sorted(set(np.percentile(ratings, [0, 25, 50, 75, 100]).tolist()))
    strata = {}
    for u, m, t, r in rows:
        s = 1 + sum(1 for b in breaks[1:-1] if r > b)
        key = hashlib.md5(f"{salt}:{u}:{m}:{t}:{int(r * 2)}".encode()).hexdigest()
        strata.setdefault(s, []).append((key, u, m, t, r))
    held = set()
    for members in strata.values():
        members.sort()
        held |= {(u, m, t) for _, u, m, t, _ in members[:math.ceil(p * len(members))]}
    return held


# Each case: rows of (userId, movieId, timestamp, rating) and the share to hold out. They
# cover a general mix, quotas of none and of all rows (so no stratum has a crossing
# bucket), a single row, a single rating value and strata of one or two rows.
DRAW_CASES = [
    ([(i, i % 13, i * 7, (i % 10 + 1) / 2.0) for i in range(997)], 0.1),
    ([(i, i % 13, i * 7, (i % 10 + 1) / 2.0) for i in range(997)], 0.0),
    ([(i, i % 13, i * 7, (i % 10 + 1) / 2.0) for i in range(997)], 1.0),
    ([(1, 1, 10, 3.5)], 0.1),
    ([(i, 2, i, 4.0) for i in range(40)], 0.25),
    ([(1, 1, 1, 0.5), (2, 1, 2, 5.0), (3, 2, 3, 5.0)] + [(i, 3, i, 3.0) for i in range(4, 30)],
     0.1),
]


@pytest.mark.parametrize("rows,p", DRAW_CASES)
def test_draw_matches_brute_force(spark, rows, p):
    df = spark.createDataFrame(rows, "userId long, movieId long, timestamp long, rating double")
    got = {(r.userId, r.movieId, r.timestamp)
           for r in stratified_split(df, p, "case-salt").where("held_out").collect()}
    assert got == _brute_force_draw(rows, p, "case-salt")


def test_split_ignores_partitioning(spark, tiny_dir):
    enriched = stages.enriched(spark, tiny_dir)
    a = stratified_split(enriched).select("userId", "movieId", "held_out")
    b = stratified_split(enriched.repartition(7, "rating")).select("userId", "movieId",
                                                                   "held_out")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = nested_split(enriched.repartition(5)).select("userId", "movieId", "split")
    d = modelling.nested_split(spark, tiny_dir).select("userId", "movieId", "split")
    assert c.exceptAll(d).count() == 0


def test_regularized_at_zero_equals_plain_models(spark, tiny_dir):
    sweep = {(r.model, r["lambda"]): r.rmse
             for r in modelling.lambda_sweep(spark, tiny_dir).collect()}
    board = {r.model: r.rmse for r in modelling.model_leaderboard(spark, tiny_dir).collect()}
    for model in (9, 10, 11):
        assert sweep[(model, 0.0)] == pytest.approx(board[model - 7], abs=1e-12)
