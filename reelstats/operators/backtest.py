"""Fit the additive model once for every year of ratings, each time on all earlier years.

All fits go together. What a fit needs of a key is a sum over the ratings of earlier years, so
each effect is one array per key, with an element for every tested year. The ratings are read
for the item effects, for the user effects and for the groups by genres and production year, from
which everything else follows, whatever the number of years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.effects import REGULARIZED_ADDED_BACK, attach_effect, key_col

SCHEMA = ("rating_year int, n_train long, n_test long, n_warm long, rmse_mean double, "
          "rmse double")


def _no_write(df: DataFrame, kind: str) -> DataFrame:
    return df


def yearly_backtest(rows: DataFrame, lam: float, added_back=REGULARIZED_ADDED_BACK,
                    materialize=_no_write) -> DataFrame:
    """Test error of each year of ratings but the first, by the model of all years before it.

    ``rows`` has userId, movieId, genres, year, rating and rating_year. A key without earlier
    ratings has no effect. ``n_warm`` counts rows whose user and movie both have some.
    """
    # One row for each calendar year.
    years = sorted(rows.groupBy("rating_year").agg(F.count(F.lit(1)), F.sum("rating")).collect())
    tested, means, sizes = [], [], []
    count, total = 0, 0.0
    for year, n, ratings in years:
        if count:
            tested.append(year)
            means.append(total / count)
            sizes.append(count)
        count, total = count + n, total + ratings
    if not tested:
        return rows.sparkSession.createDataFrame([], SCHEMA)
    fits = range(len(tested))
    own = F.array_position(F.array(*map(F.lit, tested)), F.col("rating_year")).cast("int")

    def earlier(i: int) -> Column:
        return F.col("rating_year") < tested[i]

    def of_year(effect: str) -> Column:
        """The effect in the fit that is tested on the row's own year; null without any."""
        return F.when(own > 0, F.get(f"b_{effect}", own - 1))

    def fit(source: DataFrame, effect: str, key: str, residual, n: Column) -> DataFrame:
        sums = source.groupBy(F.col(key).alias(key_col(effect))).agg(*[
            (F.sum(F.when(earlier(i), residual(i))) / (F.sum(F.when(earlier(i), n)) + F.lit(lam)))
            .alias(f"b{i}") for i in fits])
        return materialize(sums.select(key_col(effect), F.array(*[f"b{i}" for i in fits])
                                       .alias(f"b_{effect}")), f"yearly-{effect}")

    one = F.lit(1)
    by_year = rows.groupBy("movieId", "rating_year").agg(F.count(one).alias("n"),
                                                         F.sum("rating").alias("s"))
    items = fit(by_year, "item", "movieId", lambda i: F.col("s") - F.col("n") * means[i],
                F.col("n"))
    with_items = attach_effect(rows, "item", "movieId", items)
    users = fit(with_items, "user", "userId",
                lambda i: F.col("rating") - means[i] - F.col("b_item")[i], one)
    both = attach_effect(with_items, "user", "userId", users)
    from_mean = F.col("rating") - F.get(F.array(*map(F.lit, means)), own - 1)
    error = (from_mean - F.coalesce(of_year("item"), F.lit(0.0))
             - F.coalesce(of_year("user"), F.lit(0.0)))
    groups = materialize(
        both.withColumns({"_mean": F.when(own > 0, from_mean), "_error": F.when(own > 0, error),
                          "_warm": of_year("item").isNotNull() & of_year("user").isNotNull()})
        .groupBy("genres", "year", "rating_year").agg(
            F.count(one).alias("n"), F.count_if("_warm").alias("warm"),
            F.sum(F.col("_mean") * F.col("_mean")).alias("mean2"),
            F.sum("_error").alias("e1"), F.sum(F.col("_error") * F.col("_error")).alias("e2"),
            F.array(*[F.sum(F.col("rating") - means[i] - F.col("b_item")[i] - F.col("b_user")[i])
                      for i in fits]).alias("r")), "yearly-groups")
    genres = fit(groups, "genres", "genres", lambda i: F.col("r")[i], F.col("n"))
    groups = attach_effect(groups, "genres", "genres", genres)
    sign = 1 if "genres" in added_back else -1
    year = fit(groups, "year", "year",
               lambda i: F.col("r")[i] + sign * F.col("n") * F.col("b_genres")[i], F.col("n"))
    # A group's rows share both effects, so its sums of errors give the sum after subtracting them.
    shift = F.coalesce(of_year("genres"), F.lit(0.0)) + F.coalesce(of_year("year"), F.lit(0.0))
    squares = F.col("e2") - 2 * F.col("_c") * F.col("e1") + F.col("n") * F.col("_c") * F.col("_c")
    n_train = F.get(F.array(*map(F.lit, sizes)), own - 1).cast("long")
    return (attach_effect(groups, "year", "year", year).where(own > 0).withColumn("_c", shift)
            .groupBy("rating_year").agg(F.sum("n").alias("n_test"), F.sum("warm").alias("n_warm"),
                                        F.sum("mean2").alias("mean2"), F.sum(squares).alias("sse"))
            .select("rating_year", n_train.alias("n_train"), "n_test", "n_warm",
                    F.sqrt(F.col("mean2") / F.col("n_test")).alias("rmse_mean"),
                    F.sqrt(F.greatest("sse", F.lit(0.0)) / F.col("n_test")).alias("rmse")))
