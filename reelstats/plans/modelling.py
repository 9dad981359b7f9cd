"""Jobs that split the enriched ratings, fit the additive models and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.calendar import utc_year
from reelstats.functions.titles import title_year
from reelstats.operators import backfitting as BF
from reelstats.operators import effects as E
from reelstats.operators import factorization as MF
from reelstats.operators import recommend as R
from reelstats.operators import split as S
from reelstats.operators.backtest import yearly_backtest as backtest
from reelstats.operators.cleaning import one_row_per_movie
from reelstats.plans import stages
from reelstats.plans.ingest import ingest_rating_lines, upsert_movies, upsert_ratings
from reelstats.session import materialize, new_path
from reelstats.sources import lines as L
from reelstats.sources import tables as T
from reelstats.sources.snapshots import SnapshotTable

# The validation RMSE that the final model is judged against.
TARGET_RMSE = 0.86490
# Model numbers: 1 is the global mean, 2-8 add plain effects, 9-15 regularised ones.
FIRST_PLAIN_MODEL = 2
FIRST_REGULARIZED_MODEL = 9
# Length of recommendation and similarity lists, and the weight against few common users.
LIST_LENGTH = 10
SHRINK = 5.0
EFFECT_LABELS = {"item": "Movie", "user": "User", "genres": "Genres", "year": "Year",
                 "week": "Week", "wday": "Weekday", "hour": "Hour"}


def _drawn(spark: SparkSession, base_dir: str, p: float, salt: str) -> DataFrame:
    rows = stages.enriched(spark, base_dir).select("userId", "movieId", "rating", "timestamp")
    keyed = materialize(S.with_key_starts(rows, _start=salt), "draw-keys")
    return S.stratified_split(keyed, p, salt, start="_start")


def stratified_split(spark: SparkSession, base_dir: str, p: float = 0.1,
                     salt: str = "1:outer") -> DataFrame:
    """An exact seeded stratified sample of the enriched ratings, before any repair."""
    return _drawn(spark, base_dir, p, salt).select("userId", "movieId", "stratum", "held_out")


def cold_start_repair(spark: SparkSession, base_dir: str, p: float = 0.1,
                      salt: str = "1:outer") -> DataFrame:
    """The outer draw after cold-start repair, with the rows that moved back flagged."""
    return S.repair_cold_start(_drawn(spark, base_dir, p, salt), materialize=materialize).select(
        "userId", "movieId", "held_out", "moved")


def nested_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched ratings labelled train, test or validation."""
    df = stages.split(spark, base_dir)
    return df.select("userId", "movieId", "rating", "timestamp", "title", "genres", "year",
                     "week", "wday", "hour", "split")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.split_summary(stages.split(spark, base_dir))


def cold_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.cold_rows(stages.split(spark, base_dir))


def effects_plain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven plain effects fitted on train, with the published residual signs."""
    fitted = stages.sweep_fit(spark, base_dir)
    return E.effect_rows(fitted, "plain")


def effects_regularized(spark: SparkSession, base_dir: str, lam: float = 5.0) -> DataFrame:
    """The seven penalised effects fitted on train at penalty ``lam``."""
    if float(lam) in E.LAMBDAS:
        fitted = stages.sweep_fit(spark, base_dir)
        chain = next(c.name for c in fitted.chains
                     if c.added_back == E.REGULARIZED_ADDED_BACK and c.lam == float(lam))
        return E.effect_rows(fitted, chain)
    fitted = stages.regularized_fit(spark, base_dir, lam, ("train",), len(E.EFFECTS))
    return E.effect_rows(fitted, "final")


def predict_ratings(spark: SparkSession, base_dir: str, lam: float = 5.0) -> DataFrame:
    """Test rows scored with the penalised item, user, genres and year effects."""
    fitted = stages.regularized_fit(spark, base_dir, lam, ("train",), 4)
    test = stages.side(spark, base_dir, "test")
    return E.predict(test.select("userId", "movieId", "genres", "year", "rating"), fitted,
                     "final", 4).select("userId", "movieId", "rating", "pred")


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return stages.sweep_scores(spark, base_dir)


def lambda_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test RMSE of models 9-15 at every penalty of the grid (77 rows)."""
    scores = _scores(spark, base_dir)
    chains = {c.name: c.lam for c in E.sweep_chains() if c.name != "plain"}
    lam = F.create_map(*[x for name, v in chains.items() for x in (F.lit(name), F.lit(v))])
    return (scores.where(F.col("chain").isin(list(chains)) & (F.col("depth") >= 1))
            .select((F.col("depth") + FIRST_REGULARIZED_MODEL - 1).cast("int").alias("model"),
                    lam[F.col("chain")].alias("lambda"), "rmse"))


def _best_lambda(sweep: DataFrame) -> DataFrame:
    # min over (rmse, lambda) structs of non-null rmse: the lowest rmse, then the smallest
    # lambda; a model whose every rmse is null keeps null lambda and rmse.
    best = sweep.groupBy("model").agg(
        F.min(F.when(F.col("rmse").isNotNull(), F.struct("rmse", "lambda"))).alias("_b"))
    return best.select("model", F.col("_b.lambda").alias("lambda"),
                       F.col("_b.rmse").alias("rmse"))


def best_lambda(spark: SparkSession, base_dir: str) -> DataFrame:
    return _best_lambda(lambda_sweep(spark, base_dir))


def _method_label(depth: int) -> str:
    names = [EFFECT_LABELS[e] for e, _ in E.EFFECTS[:depth]]
    return " + ".join(names) + " Effect Model" if names else "Just the Average"


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen additive models by test RMSE, in model order."""
    scores = _scores(spark, base_dir)
    n_effects = len(E.EFFECTS)
    labels = F.create_map(*[x for d in range(n_effects + 1)
                            for x in (F.lit(d), F.lit(_method_label(d)))])
    mean_model = scores.where((F.col("chain") == "plain") & (F.col("depth") == 0)).select(
        F.lit(1).alias("model"), F.lit(_method_label(0)).alias("method"),
        F.lit(None).cast("double").alias("lambda"), "rmse")
    plain = scores.where((F.col("chain") == "plain") & (F.col("depth") >= 1)).select(
        (F.col("depth") + FIRST_PLAIN_MODEL - 1).cast("int").alias("model"),
        labels[F.col("depth")].alias("method"),
        F.lit(None).cast("double").alias("lambda"), "rmse")
    best = _best_lambda(lambda_sweep(spark, base_dir))
    regularized = best.select(
        "model",
        F.concat(F.lit("Regularized "), labels[F.col("model") - FIRST_REGULARIZED_MODEL + 1],
                 F.lit(" (lambda = "), F.format_number(F.col("lambda"), 0), F.lit(")"))
        .alias("method"),
        "lambda", "rmse")
    return mean_model.unionByName(plain).unionByName(regularized)


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leaderboard row with the lowest non-null rmse; a tie goes to the smaller model."""
    board = model_leaderboard(spark, base_dir)
    return board.where(F.col("rmse").isNotNull()).orderBy("rmse", "model").limit(1)


def _final_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    fitted = stages.final_model(spark, base_dir)
    validation = stages.side(spark, base_dir, "validation")
    return E.predict(validation.select("userId", "movieId", "genres", "year", "rating"),
                     fitted, "final", stages.FINAL_DEPTH)


def final_validation(spark: SparkSession, base_dir: str, model_dir: str | None = None
                     ) -> DataFrame:
    """The final model refitted on development rows, scored on validation rows.

    The model is written to ``model_dir``; ``saved_model`` reads it back.
    """
    table = SnapshotTable(spark, model_dir or stages.store_folder(spark, base_dir, "final-model"))
    table.commit(E.model_rows(stages.final_model(spark, base_dir), "final"), ("effect",))
    return E.rmse(_final_predictions(spark, base_dir))


def saved_model(spark: SparkSession, base_dir: str, model_dir: str | None = None
                ) -> E.FittedEffects:
    """The model that the last ``final_validation`` wrote, in this session or an earlier one."""
    table = SnapshotTable(spark, model_dir or stages.store_folder(spark, base_dir, "final-model"))
    rows = table.read()
    if rows is None:
        raise ValueError(f"no model has been written to {table.root}")
    return E.model_from_rows(rows, "final", E.EFFECTS[:stages.FINAL_DEPTH])


def target_check(spark: SparkSession, base_dir: str, target: float = TARGET_RMSE
                 ) -> DataFrame:
    return final_validation(spark, base_dir).select(
        "rmse", F.lit(float(target)).alias("target"),
        (F.col("rmse") < F.lit(float(target))).alias("met"))


def rmse_by_rating_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation error of the final model per true rating value."""
    preds = _final_predictions(spark, base_dir)
    err = F.col("pred") - F.col("rating")
    return preds.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("pred").alias("n_scored"),
        F.avg(err).alias("mean_error"), F.sqrt(F.avg(err * err)).alias("rmse"))


def _rmse_by_support(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    """Validation error of the final model by the decade of ``key``'s development count.

    Bucket b holds rows whose key has 10^b to 10^(b+1) - 1 development ratings; -1 holds
    keys with none. The counts are one partial aggregation over the development rows,
    joined to the validation predictions by key.
    """
    preds = _final_predictions(spark, base_dir)
    support = materialize(stages.side(spark, base_dir, "train", "test").groupBy(key)
                          .agg(F.count(F.lit(1)).alias("_c")), "support")
    # floor(log10(c)) in exact integer arithmetic: the number of decimal digits minus one.
    bucket = F.when(F.col("_c").isNull(), F.lit(-1)).otherwise(
        F.length(F.col("_c").cast("string")) - 1).cast("int")
    err = F.col("pred") - F.col("rating")
    return (preds.join(support, key, "left").groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("pred").alias("n_scored"),
                 F.sqrt(F.avg(err * err)).alias("rmse")))


def rmse_by_item_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation error of the final model by the decade of the movie's development count."""
    return _rmse_by_support(spark, base_dir, "movieId")


def rmse_by_user_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation error of the final model by the decade of the user's development count.

    Shows how much worse the model does for users with few ratings to learn from.
    """
    return _rmse_by_support(spark, base_dir, "userId")


def score_new_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newly landed rating lines scored with the final model."""
    fitted = stages.final_model(spark, base_dir)
    items = materialize(one_row_per_movie(T.movies(spark, base_dir)).select(
        "movieId", "genres", title_year("title").alias("year")), "items")
    new_rows = ingest_rating_lines(spark, base_dir).join(items, "movieId", "left")
    return E.predict(new_rows, fitted, "final", stages.FINAL_DEPTH).select(
        "file", "line_no", "userId", "movieId", "rating", "pred")


def effects_backfitting(spark: SparkSession, base_dir: str, lam: float = 5.0) -> DataFrame:
    """Jointly fitted penalised item and user effects on train, iterated to convergence."""
    mu, items, users, _ = BF.backfit_item_user(stages.side(spark, base_dir, "train"), lam,
                                               materialize=materialize)
    return BF.effect_table(items, users)


def matrix_factorization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Biases plus ALS factors fitted on train; test error, with the model saved."""
    baseline, model, _ = MF.tune_factor_model(stages.side(spark, base_dir, "train"),
                                              materialize=materialize)
    MF.save_factor_model(baseline, model, new_path(spark, "factor-model"))
    test = stages.side(spark, base_dir, "test").select("userId", "movieId", "rating")
    return E.rmse(MF.predict_factor_model(test, baseline, model)).select(
        "rmse", "n_rows", "n_scored")


def yearly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the final model, fitted on all earlier years, predicts each year of ratings."""
    rows = stages.enriched(spark, base_dir).select(
        "userId", "movieId", "genres", "year", "rating", utc_year("timestamp").alias("rating_year"))
    return backtest(rows, stages.FINAL_LAMBDA, materialize=materialize)


def promote_retrained_model(spark: SparkSession, base_dir: str, store_dir: str | None = None
                            ) -> DataFrame:
    """Fit the final model on the ratings before and after an update; keep the better one.

    Both are tested on the newest drops of rating lines, where a key without ratings has no
    effect. The model with the lower error, on a tie the current one, is written to ``store_dir``.
    """
    items = materialize(upsert_movies(spark, base_dir).select(
        "movieId", "genres", title_year("title").alias("year")), "items")
    test = materialize(L.rating_rows(T.read_table(spark, base_dir, "rating_drops"))
                       .select("userId", "movieId", "rating").join(items, "movieId", "left"),
                       "newest-ratings")
    chain = E.Chain("final", stages.FINAL_LAMBDA, E.REGULARIZED_ADDED_BACK)
    effects = E.EFFECTS[:stages.FINAL_DEPTH]
    error = F.col("rating")
    for effect, _ in effects:
        error = error - F.coalesce(E.b_col(effect, "final"), F.lit(0.0))
    fits, rows = {}, []
    for name, ratings in (("current", stages.clean(spark, base_dir)),
                          ("retrained", upsert_ratings(spark, base_dir))):
        fitted = fits[name] = E.fit_effect_chains(ratings.join(items, "movieId", "left"), [chain],
                                                  effects, materialize=materialize)
        miss = error - F.lit(fitted.mu)
        n_train = fitted.tables[0].agg(F.sum("n")).first()[0]
        rows.append((name, n_train, *E.attach_all(test, fitted).agg(
            F.count(F.lit(1)), F.sqrt(F.avg(miss * miss))).first()))
    better = rows[0][3] is not None and rows[1][3] < rows[0][3]
    promoted = "retrained" if better else "current"
    SnapshotTable(spark, store_dir or stages.store_folder(spark, base_dir, "promoted-model")).commit(
        E.model_rows(fits[promoted], "final"), ("effect",))
    return spark.createDataFrame(
        [(*row, row[0] == promoted) for row in rows],
        "model string, n_train long, n_test long, rmse double, promoted boolean")


def _ranked_movies(spark: SparkSession, base_dir: str, fitted: E.FittedEffects) -> DataFrame:
    """Movies the model was fitted on, with their ``place`` in the order of their effects."""
    catalogue = materialize(one_row_per_movie(T.movies(spark, base_dir)).select(
        "movieId", "title", "genres", title_year("title").alias("year")), "catalogue")
    item, _, genres, year = fitted.tables
    rated = item.select(F.col("k_item").alias("movieId"), F.col("b_item__final").alias("b_item"))
    scored = E.attach_effect(E.attach_effect(rated.join(catalogue, "movieId", "left"),
                                             "genres", "genres", genres), "year", "year", year)
    score = F.col("b_item") + F.col("b_genres__final") + F.col("b_year__final")
    return materialize(R.in_order(
        scored.select("movieId", "title", score.alias("score"), F.round(score, 6).alias("rounded")),
        [F.col("rounded").desc(), F.col("movieId")], "place", materialize), "ranked-movies")


def recommendation_quality(spark: SparkSession, base_dir: str, k: int = LIST_LENGTH,
                           liked_from: float = 4.0) -> DataFrame:
    """How many movies that users later liked are in their lists, by model and by popularity.

    Lists are made from the development rows alone. A movie counts as liked if a validation row
    gives it ``liked_from`` stars or more; users without such a row are left out.
    """
    known = stages.side(spark, base_dir, "train", "test").select("userId", "movieId")
    liked = materialize(stages.side(spark, base_dir, "validation")
                        .where(F.col("rating") >= liked_from).select("userId", "movieId"), "liked")
    users = materialize(
        liked.groupBy("userId").agg(F.count(F.lit(1)).alias("n_liked")).join(
            known.groupBy("userId").agg(F.count(F.lit(1)).alias("n")), "userId", "left")
        .fillna(0, ["n"]), "users")
    popular = R.in_order(known.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings")),
                         [F.col("ratings").desc(), F.col("movieId")], "place", materialize)
    n_users = users.count()
    out = None
    for name, items in (("model", _ranked_movies(spark, base_dir,
                                                 stages.final_model(spark, base_dir))),
                        ("popular", materialize(popular, "popular-movies"))):
        found = (R.best_unrated(known, items, users, k).join(items.select("place", "movieId"), "place")
                 .join(liked, ["userId", "movieId"]).join(users, "userId"))
        part = R.hits_by_length(found, n_users, k).select(F.lit(name).alias("list"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def top_recommendations(spark: SparkSession, base_dir: str, k: int = LIST_LENGTH,
                        store_dir: str | None = None) -> DataFrame:
    """The ``k`` movies that the final model rates highest of those a user has not rated.

    Without the user's own effect the order of movies is the same for everyone; ties go to the
    smaller movieId. The lists are committed to ``store_dir`` as the current recommendations.
    """
    fitted = stages.full_model(spark, base_dir)
    items, user = _ranked_movies(spark, base_dir, fitted), fitted.tables[1]
    users = user.select(F.col("k_user").alias("userId"), "n", F.col("b_user__final").alias("b_user"))
    lists = (R.best_unrated(stages.enriched(spark, base_dir), items, users, k)
             .join(items, "place").join(users, "userId")
             .select("userId", F.col("rank").cast("int").alias("rank"), "movieId", "title",
                     (F.lit(fitted.mu) + F.col("b_user") + F.col("score")).alias("pred")))
    table = SnapshotTable(spark, store_dir or stages.store_folder(spark, base_dir,
                                                                  "recommendations"))
    return spark.read.parquet(table.commit(lists)["snapshot"])


def similar_movies(spark: SparkSession, base_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """For each movie, the ``k`` movies that the same users rate most alike."""
    return R.similar_items(stages.clean(spark, base_dir), k, SHRINK, materialize)
