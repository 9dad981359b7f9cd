"""Additive rating predictors: a global mean plus effects fitted one key at a time.

An effect of key ``k`` is, per key value (null being a value of its own), the residual sum
divided by ``n + lambda``; ``lambda = 0`` gives the plain mean. Effects are fitted once each,
in a fixed order. The residual of a stage subtracts every earlier effect, except those
named in ``added_back``, which are added instead: the published analysis this library
reproduces adds some earlier effects back, and its presets are kept here
(``PLAIN_ADDED_BACK`` and ``REGULARIZED_ADDED_BACK``).

Several fits that share the effect order -- different penalties or sign conventions -- are
carried together as *chains*: each chain owns one residual column and one effect column,
so one grouped aggregation per effect fits every chain at once, and one scoring pass
scores every chain at every depth.

Scale notes: item and user effect tables grow with the data; they are broadcast up to a
bounded size and joined by key beyond it, where a hot movie is absorbed by adaptive skew-join
splitting. Year, week, weekday and hour tables are bounded by their domains (at most about
eleven thousand rows) and are broadcast. Each effect table is written before the next stage.
Rows are only ever shuffled as they are, never with a column for each chain. All chains share the
sum and count of an item, which are sent to the rows in place of its effects. After the item and
user stages the training rows are reduced once to sums per value of each remaining key and
counts per pair of values, from which the later effects follow.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.session import broadcast_if_small

# (effect name, key column) in fitting order.
EFFECTS = [("item", "movieId"), ("user", "userId"), ("genres", "genres"), ("year", "year"),
           ("week", "week"), ("wday", "wday"), ("hour", "hour")]
# Effects whose key domain is bounded (a 4-character year, 53 weeks, 7 days, 24 hours).
BOUNDED_EFFECTS = frozenset({"year", "week", "wday", "hour"})
# Earlier effects added back, instead of subtracted, in the residuals as published.
PLAIN_ADDED_BACK = frozenset({"year", "week", "wday"})
REGULARIZED_ADDED_BACK = frozenset({"genres", "year", "week", "wday"})
# The penalty grid of the sweep: 0 to 10 in steps of 1.
LAMBDAS = [float(x) for x in range(0, 11)]


@dataclass(frozen=True)
class Chain:
    """One fit: a penalty and the set of earlier effects that are added back."""

    name: str
    lam: float = 0.0
    added_back: frozenset = field(default_factory=frozenset)


@dataclass
class FittedEffects:
    """The global mean and one table per effect: (k_<effect>, n, b_<effect>__<chain>...)."""

    mu: float
    effects: list
    chains: list
    tables: list


def b_col(effect: str, chain: str) -> str:
    return f"b_{effect}__{chain}"


def key_col(effect: str) -> str:
    return f"k_{effect}"


def _identity(df: DataFrame, kind: str) -> DataFrame:
    return df


def attach_effect(rows: DataFrame, effect: str, key: str, table: DataFrame) -> DataFrame:
    """Left-join an effect table on ``key``; a null key matches the null key's effect."""
    t = table.drop("n")
    if effect in BOUNDED_EFFECTS:
        t = F.broadcast(t)
    return rows.join(t, rows[key].eqNullSafe(t[key_col(effect)]), "left").drop(key_col(effect))


def _residual(rating: str, mu: float, prior: list, chain: Chain) -> Column:
    r = F.col(rating) - F.lit(mu)
    for effect, _ in prior:
        b = F.col(b_col(effect, chain.name))
        r = r + b if effect in chain.added_back else r - b
    return r


def _signed(chain: Chain, effects: list) -> Column:
    """The sum of the given effects of ``chain``, each added back or subtracted."""
    total = F.lit(0.0)
    for effect, _ in effects:
        b = F.col(b_col(effect, chain.name))
        total = total + b if effect in chain.added_back else total - b
    return total


def fit_effect_chains(train: DataFrame, chains: list, effects=EFFECTS, rating: str = "rating",
                      mu: float | None = None, materialize=None,
                      group_after: int = 2) -> FittedEffects:
    """Fit ``effects`` in order on ``train`` for every chain at once.

    After the first ``group_after`` effects (item and user, whose keys are as fine as the
    rows), each chain's residuals are summed once per value of every remaining key. Every later
    residual differs from those only by effects of the remaining keys, and how often two of
    their values meet is counted once too, so the remaining effects are fitted exactly from
    these two small tables.

    ``materialize(df, kind)`` writes a frame and returns the written table; it cuts lineage
    after every stage so that the plan stays linear in the number of stages.
    """
    write = materialize or _identity
    if mu is None:
        mu = train.agg(F.avg(rating)).first()[0]
        if mu is None:
            raise ValueError("cannot fit effects on an empty training set")
    mu = float(mu)
    rows = train.select(*dict.fromkeys(k for _, k in effects), rating)
    base, later = effects[:group_after], effects[group_after:]
    tables = []

    def effect_columns(effect: str, chain_sums: list) -> list:
        return [(r / (F.col("_n") + F.lit(float(c.lam)))).alias(b_col(effect, c.name))
                for c, r in zip(chains, chain_sums)]

    def small(effect: str, table: DataFrame, n_columns: int) -> DataFrame:
        if materialize is None or effect in BOUNDED_EFFECTS:
            return table
        return broadcast_if_small(table, 8 * (n_columns + 4))

    def add(effect: str, key: str, agg: DataFrame) -> None:
        table = write(agg.select(
            F.col(key).alias(key_col(effect)), F.col("_n").cast("bigint").alias("n"),
            *effect_columns(effect, [F.col(f"_r_{c.name}") for c in chains])), f"effect-{effect}")
        tables.append(small(effect, table, len(chains)))

    def with_base(df: DataFrame, n_effects: int) -> DataFrame:
        # The largest table, that of the users, comes first: it meets rows that are still narrow.
        for (effect, key), table in reversed(list(zip(base[1:n_effects], tables[1:]))):
            df = attach_effect(df, effect, key, table)
        if n_effects:
            df = attach_effect(df, first, first_key, sent_sums)
            df = df.withColumns(dict(zip([b_col(first, c.name) for c in chains],
                                         effect_columns(first, [F.col("_r")] * len(chains)))))
        return df.drop("_n", "_r")

    def sums(prior: list) -> list:
        return [F.count(F.lit(1)).alias("_n"), *[F.sum(_residual(rating, mu, prior, c))
                                                 .alias(f"_r_{c.name}") for c in chains]]

    # No effect comes before the first, so its sums are the same in every chain.
    first, first_key = base[0]
    first_sums = write(rows.groupBy(F.col(first_key).alias(key_col(first))).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(rating) - F.lit(mu)).alias("_r")),
        f"effect-{first}")
    sent_sums = small(first, first_sums, 1)
    # Scoring joins the effects of a few chains at a time.
    tables.append(small(first, first_sums.select(
        key_col(first), F.col("_n").alias("n"),
        *effect_columns(first, [F.col("_r")] * len(chains))), min(len(chains), CHAINS_PER_PASS)))
    for i, (effect, key) in enumerate(base[1:], start=1):
        # Dealt out by key, the rows of a key meet before they have a sum for each chain.
        dealt = rows.select(*dict.fromkeys(k for _, k in base[:i + 1]), rating)
        add(effect, key, with_base(dealt.hint("rebalance", key), i)
            .groupBy(key).agg(*sums(base[:i])))
    if not later:
        return FittedEffects(mu=mu, effects=list(effects), chains=list(chains), tables=tables)

    keys = list(dict.fromkeys(k for _, k in later))
    pairs = [[a, b] for i, a in enumerate(keys) for b in keys[i + 1:]]
    which = F.grouping_id().alias("_set")
    totals = write(with_base(rows, len(base)).groupingSets([[k] for k in keys], *keys)
                   .agg(which, *sums(base)), "train-sums")
    meets = write(rows.groupingSets(pairs, *keys).agg(which, F.count(F.lit(1)).alias("_n")),
                  "train-pairs") if pairs else None

    def grouped_by(table: DataFrame, *wanted: str) -> DataFrame:
        # Keys that a row is not grouped by set their bit, the last key's being the lowest.
        return table.where(F.col("_set") == sum(
            1 << i for i, k in enumerate(reversed(keys)) if k not in wanted))

    for i, (effect, key) in enumerate(later):
        own = grouped_by(totals, key)
        parts = own.select(key, "_n", *[f"_r_{c.name}" for c in chains])
        for j, (other, other_key) in enumerate(later[:i]):
            met = own if other_key == key else grouped_by(meets, key, other_key)
            met = attach_effect(met.select(*dict.fromkeys((key, other_key)), "_n"),
                                other, other_key, tables[len(base) + j])
            parts = parts.unionByName(met.select(
                key, F.lit(0).cast("bigint").alias("_n"),
                *[(F.col("_n") * _signed(c, [(other, other_key)])).alias(f"_r_{c.name}")
                  for c in chains]))
        add(effect, key, parts.groupBy(key).agg(*[
            F.sum(c).alias(c) for c in parts.columns if c != key]))
    return FittedEffects(mu=mu, effects=list(effects), chains=list(chains), tables=tables)


def attach_all(rows: DataFrame, fitted: FittedEffects, depth: int | None = None) -> DataFrame:
    depth = len(fitted.effects) if depth is None else depth
    for (effect, key), table in list(zip(fitted.effects, fitted.tables))[:depth]:
        rows = attach_effect(rows, effect, key, table)
    return rows


def prediction(fitted: FittedEffects, chain: str, depth: int) -> Column:
    """mu plus the first ``depth`` effects of ``chain``; null if any effect is missing."""
    pred = F.lit(fitted.mu)
    for effect, _ in fitted.effects[:depth]:
        pred = pred + F.col(b_col(effect, chain))
    return pred


def predict(rows: DataFrame, fitted: FittedEffects, chain: str, depth: int | None = None,
            out: str = "pred") -> DataFrame:
    """``rows`` with a prediction column from the first ``depth`` effects of ``chain``."""
    depth = len(fitted.effects) if depth is None else depth
    attached = attach_all(rows, fitted, depth)
    drop = [b_col(e, c.name) for e, _ in fitted.effects[:depth] for c in fitted.chains]
    return attached.withColumn(out, prediction(fitted, chain, depth)).drop(*drop)


# Chains scored per pass: keeps joined rows well under Spark's field limit for generated code.
CHAINS_PER_PASS = 7


def score_chains(test: DataFrame, fitted: FittedEffects, rating: str = "rating") -> DataFrame:
    """RMSE of every chain at every depth 0..len(effects).

    Chains are scored in passes of ``CHAINS_PER_PASS``; see ``_score_pass``.
    """
    chains = fitted.chains
    parts = [_score_pass(test, fitted, chains[i:i + CHAINS_PER_PASS], rating)
             for i in range(0, len(chains), CHAINS_PER_PASS)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _score_pass(test: DataFrame, fitted: FittedEffects, chains: list, rating: str
                ) -> DataFrame:
    """RMSE of the given chains at every depth from one pass over ``test``.

    Returns (chain, depth, n_rows, n_scored, rmse). Depth 0 is the global mean. A row
    whose prediction is null (an unseen key) is not scored, and the rmse is null unless
    every row is scored.

    Each test row yields one narrow record per chain holding its cumulative predictions,
    and a grouped aggregate by chain (combined map-side, so only one partial row per chain
    and task is shuffled) sums the squared errors. Rows stay narrow enough for whole-stage
    generated code whatever the number of chains.
    """
    keys = [k for _, k in fitted.effects]
    wanted = {b_col(e, c.name) for e, _ in fitted.effects for c in chains}
    rows = test.select(*dict.fromkeys(keys), rating)
    # Users, the largest table, come before movies: they meet rows that are still narrow.
    for (effect, key), table in sorted(zip(fitted.effects, fitted.tables),
                                       key=lambda e: e[0][0] != "user"):
        keep = [key_col(effect), "n"] + [c for c in table.columns if c in wanted]
        rows = attach_effect(rows, effect, key, table.select(*keep))
    n_effects = len(fitted.effects)
    records = []
    for c in chains:
        pred = F.lit(fitted.mu)
        fields = [F.lit(c.name).alias("chain")]
        for d, (effect, _) in enumerate(fitted.effects, start=1):
            pred = pred + F.col(b_col(effect, c.name))
            fields.append(pred.alias(f"p{d}"))
        records.append(F.struct(*fields))
    per_chain = rows.select(rating, F.inline(F.array(*records)))
    err = [F.col(rating) - F.lit(fitted.mu)] + [F.col(rating) - F.col(f"p{d}")
                                                 for d in range(1, n_effects + 1)]
    totals = per_chain.groupBy("chain").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.col(f"p{d}")).alias(f"s{d}") for d in range(1, n_effects + 1)],
        *[F.sum(e * e).alias(f"e{d}") for d, e in enumerate(err)])
    # Chains keep their rows, with null scores, where there is nothing to score.
    named = test.sparkSession.createDataFrame([(c.name,) for c in chains], "chain string")
    totals = named.join(totals, "chain", "left").fillna(
        0, ["n", *[f"s{d}" for d in range(1, n_effects + 1)]])
    cells = []
    for d in range(0, n_effects + 1):
        n = F.col("n")
        scored = n if d == 0 else F.col(f"s{d}")
        cells.append(F.struct(
            F.lit(d).alias("depth"), n.cast("bigint").alias("n_rows"),
            scored.cast("bigint").alias("n_scored"),
            F.when((scored == n) & (n > 0), F.sqrt(F.col(f"e{d}") / n)).alias("rmse")))
    return totals.select("chain", F.inline(F.array(*cells)))


def rmse(df: DataFrame, actual: str = "rating", predicted: str = "pred") -> DataFrame:
    """One row: rmse over all rows (null if any prediction is null), n_scored, n_rows."""
    err = F.col(actual) - F.col(predicted)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(err).alias("n_scored"),
                  F.sum(err * err).alias("_sse")).select(
        F.when((F.col("n_scored") == F.col("n_rows")) & (F.col("n_rows") > 0),
               F.sqrt(F.col("_sse") / F.col("n_rows"))).alias("rmse"),
        F.col("n_scored").cast("bigint").alias("n_scored"),
        F.col("n_rows").cast("bigint").alias("n_rows"))


def effect_rows(fitted: FittedEffects, chain: str) -> DataFrame:
    """All effect tables of one chain as (effect, key, n, b); keys as decimal text."""
    parts = []
    for (effect, _), table in zip(fitted.effects, fitted.tables):
        parts.append(table.select(F.lit(effect).alias("effect"),
                                  F.col(key_col(effect)).cast("string").alias("key"),
                                  "n", F.col(b_col(effect, chain)).alias("b")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_rows(fitted: FittedEffects, chain: str) -> DataFrame:
    """One chain as a table that holds all it predicts with: its effects, and the mean.

    The mean is the row of effect 'mean'.
    """
    effects = effect_rows(fitted, chain)
    mean = effects.sparkSession.range(1).select(
        F.lit("mean").alias("effect"), F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("bigint").alias("n"), F.lit(fitted.mu).alias("b"))
    return effects.unionByName(mean)


def model_from_rows(rows: DataFrame, chain: str, effects=EFFECTS) -> FittedEffects:
    """The model that ``model_rows`` gave, ready to predict."""
    types = {"movieId": "bigint", "userId": "bigint", "genres": "string"}
    tables = [rows.where(F.col("effect") == effect).select(
        F.col("key").cast(types.get(key, "int")).alias(key_col(effect)), "n",
        F.col("b").alias(b_col(effect, chain))) for effect, key in effects]
    mu = rows.where(F.col("effect") == "mean").first()["b"]
    return FittedEffects(mu=mu, effects=list(effects), chains=[Chain(chain)], tables=tables)


def sweep_chains(lambdas=LAMBDAS) -> list:
    """The plain chain (models 2-8) and one regularised chain per penalty (models 9-15)."""
    chains = [Chain("plain", 0.0, PLAIN_ADDED_BACK)]
    for lam in lambdas:
        label = str(int(lam)) if float(lam).is_integer() else str(lam).replace(".", "_")
        chains.append(Chain(f"reg{label}", float(lam), REGULARIZED_ADDED_BACK))
    return chains
