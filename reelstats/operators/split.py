"""Seeded, exact, stratified hold-out splits with cold-start repair.

A draw cuts the outcome at its distinct 0, 25, 50, 75 and 100% quantiles (linear
interpolation) into at most four strata, closed on the right with the least value in the
first. In each stratum of ``n`` rows the first ``ceil(p * n)`` rows by a salted md5 key are
held out. The key depends only on the row's values, so the draw does not depend on
partitioning or row order.

Selecting the first rows of a stratum without sorting it in one task: rows are counted per
(stratum, key prefix) bucket; running totals over that small table show which buckets are
wholly inside the quota and which single bucket per stratum crosses it; only the rows of
that crossing bucket are ranked. The prefix length grows with the row count, so the bucket
table and the crossing bucket both stay near the square root of the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import broadcast_if_small

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
# Hex digits of stored key prefixes: enough buckets for tables of billions of rows, and few enough
# for a task to count its rows by them in memory.
STORED_DIGITS = 3
# About the size in memory of a key and its flag.
KEY_BYTES = 32


def split_key(salt: str, keys=("userId", "movieId", "timestamp"), outcome: str = "rating"
              ) -> Column:
    """md5 hex of 'salt:userId:movieId:timestamp:stars*2'."""
    parts = [F.lit(salt)] + [F.col(k).cast("string") for k in keys] + [
        (F.col(outcome) * 2).cast("bigint").cast("string")]
    return F.md5(F.concat_ws(":", *parts))


def key_start(key: Column, digits: int) -> Column:
    """The first hex digits of a key, in the order of the keys."""
    return F.substring(key, 1, digits)


def with_key_starts(df: DataFrame, **salts: str) -> DataFrame:
    """``df`` with a column for each salt, named as given, of how the rows' keys start.

    Written once with the rows, these columns spare each later pass of a draw the hashing.
    """
    return df.withColumns({name: key_start(split_key(salt), STORED_DIGITS)
                           for name, salt in salts.items()})


def quantile_breaks(df: DataFrame, outcome: str = "rating") -> tuple[list[float], int]:
    """Sorted distinct quantile breaks of ``outcome`` (at most five) and the row count.

    Exact linear-interpolation percentiles are taken from the value-count table, which has
    one row per distinct outcome value, so no task holds the raw rows; the same small job
    also gives the number of rows.
    """
    value_counts = df.groupBy(outcome).agg(F.count(F.lit(1)).alias("_freq"))
    row = value_counts.agg(
        F.percentile(F.when(F.col(outcome).isNotNull(), F.col(outcome)), F.lit(QUANTILES),
                     F.col("_freq")).alias("_q"),
        F.sum("_freq").alias("_n")).first()
    return sorted(set(row["_q"] or [])), int(row["_n"] or 0)


def stratum_of(value: Column, breaks: list[float]) -> Column:
    """1-based stratum of ``value`` given sorted distinct breaks c0 < c1 < ... < cm.

    Intervals are closed on the right and the least value falls in the first stratum.
    """
    total = F.lit(1)
    for b in breaks[1:-1]:
        total = total + F.when(value > F.lit(float(b)), 1).otherwise(0)
    return total.cast("int")


def _prefix_length(n_rows: int) -> int:
    # About sqrt(n) buckets: 16^L >= sqrt(n).
    return max(1, min(15, math.ceil(math.log2(max(n_rows, 2)) / 8)))


def _lookup(values: dict) -> Column:
    """The value for this row's stratum from a small literal map; null when absent."""
    if not values:
        return F.lit(None)
    pairs = []
    for stratum, value in sorted(values.items()):
        pairs += [F.lit(int(stratum)), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), F.col("stratum"))


def stratified_split(df: DataFrame, p: float = 0.1, salt: str = "1:outer",
                     outcome: str = "rating",
                     keys=("userId", "movieId", "timestamp"), start: str | None = None
                     ) -> DataFrame:
    """``df`` plus ``stratum`` (1 = lowest) and ``held_out`` for an exact seeded draw.

    Each stratum of n rows has exactly ceil(p * n) held-out rows (p as a double). Three
    small driver-side results steer the plan: the quantile breaks with the row count, one
    (last full prefix, crossing prefix, room) triple per stratum, and its last held-out key.
    ``start`` names a column that has the keys' first digits already, as ``key_start`` gives
    them; whole keys are then made for the crossing buckets only.
    """
    breaks, n_rows = quantile_breaks(df, outcome)
    key = split_key(salt, keys, outcome)
    prefix = F.col(start) if start else key_start(key, _prefix_length(n_rows))
    keyed = df.withColumns({"stratum": stratum_of(F.col(outcome), breaks), "_prefix": prefix})

    buckets = keyed.groupBy("stratum", "_prefix").agg(F.count(F.lit(1)).alias("_n"))
    by_prefix = Window.partitionBy("stratum").orderBy("_prefix")
    totals = (buckets
              .withColumn("_before", F.coalesce(F.sum("_n").over(
                  by_prefix.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_size", F.sum("_n").over(Window.partitionBy("stratum")))
              .withColumn("_quota", F.ceil(F.lit(float(p)) * F.col("_size"))))
    # Per stratum: the last prefix wholly inside the quota, and the one bucket where the
    # running total crosses it with the number of rows still to take there.
    limits = totals.groupBy("stratum").agg(
        F.max(F.when(F.col("_before") + F.col("_n") <= F.col("_quota"), F.col("_prefix")))
        .alias("full_upto"),
        F.max(F.when((F.col("_before") < F.col("_quota"))
                     & (F.col("_before") + F.col("_n") > F.col("_quota")), F.col("_prefix")))
        .alias("cross_prefix"),
        F.max(F.when((F.col("_before") < F.col("_quota"))
                     & (F.col("_before") + F.col("_n") > F.col("_quota")),
                     F.col("_quota") - F.col("_before"))).alias("room")).collect()

    # The per-stratum limits are looked up in small literal maps keyed by stratum, so the
    # salted hash appears once in each condition instead of once per stratum.
    full_upto = _lookup({lim["stratum"]: lim["full_upto"] for lim in limits
                         if lim["full_upto"] is not None})
    crossing = _lookup({lim["stratum"]: lim["cross_prefix"] for lim in limits
                        if lim["cross_prefix"] is not None})
    room = _lookup({lim["stratum"]: int(lim["room"]) for lim in limits
                    if lim["cross_prefix"] is not None})
    held_expr = F.coalesce(F.col("_prefix") <= full_upto, F.lit(False))
    cross_expr = F.coalesce(F.col("_prefix") == crossing, F.lit(False))
    room_expr = room.cast("bigint")
    cols = df.columns + ["stratum", "held_out"]
    crossers = keyed.where(cross_expr)
    by_key = Window.partitionBy("stratum").orderBy("_key")
    # The last key that is held out in each stratum, and the first that is not.
    edge = (crossers.select("stratum", key.alias("_key"), room_expr.alias("_room"))
            .withColumn("_past", F.row_number().over(by_key) - F.col("_room"))
            .where(F.col("_past").isin(0, 1)).select("stratum", "_past", "_key").collect())
    last = {r["stratum"]: r["_key"] for r in edge if r["_past"] == 0}
    if all(last[r["stratum"]] < r["_key"] for r in edge if r["_past"] == 1):
        within = F.coalesce(key <= _lookup(last), F.lit(False))
        return keyed.withColumn("held_out", held_expr | (cross_expr & within)).select(*cols)
    # Equal rows have equal keys; where the quota ends between them, they are counted off.
    rest = keyed.where(~cross_expr).withColumn("held_out", held_expr)
    order = [key] + [F.col(k) for k in keys] + [F.col(outcome)]
    cross_rows = crossers.withColumn(
        "held_out", F.row_number().over(Window.partitionBy("stratum").orderBy(*order))
        <= room_expr)
    return rest.select(*cols).unionByName(cross_rows.select(*cols))


def repair_cold_start(flagged: DataFrame, user: str = "userId", item: str = "movieId",
                      materialize=None, rows: DataFrame | None = None) -> DataFrame:
    """Move held-out rows whose user or item has no kept row back to the kept side.

    Membership is judged against the kept rows before any row moves. Adds ``moved`` and the
    reason columns ``_user_cold`` and ``_item_cold``; ``held_out`` is the repaired flag.
    ``rows`` are those of ``flagged`` to return, by default all. As only held-out rows can move,
    these are enough where the others are at hand.
    All items, but of the many users only those whose every row is held out, meet the rows. With
    ``materialize(df, kind)`` they are written first; small tables are then broadcast, and in the
    join with a large one Spark can split the rows of a hot movie.
    """
    rows = flagged if rows is None else rows
    for key, name in ((user, "_user_cold"), (item, "_item_cold")):
        cold = flagged.groupBy(key).agg(F.bool_and("held_out").alias(name))
        if key == user:
            cold = cold.where(name)
        if materialize is not None:
            cold = broadcast_if_small(materialize(cold, "cold-keys"), KEY_BYTES)
        # Null keys match no kept row.
        rows = rows.join(cold, key, "left").withColumn(name, F.col("held_out") & (
            F.coalesce(name, F.lit(False)) | F.col(key).isNull()))
    moved = F.col("_user_cold") | F.col("_item_cold")
    kept = [c for c in flagged.columns if c != "held_out"]
    return rows.select(*kept, (F.col("held_out") & ~moved).alias("held_out"),
                       moved.alias("moved"), "_user_cold", "_item_cold")


def cold_reason(user_cold: Column, item_cold: Column) -> Column:
    return (F.when(user_cold & item_cold, "both").when(user_cold, "user")
            .when(item_cold, "movie"))


def _draw(rows: DataFrame, p: float, salt: str, start: str, level: str, materialize
          ) -> tuple[DataFrame, DataFrame]:
    """The rows that stay after a draw and its repair, and those held out.

    Both have ``<level>_reason``, which says why a repair moved the row back, else null. Only
    held-out rows meet the cold keys, and the few that move back are written.
    """
    flagged = stratified_split(rows, p, salt, start=start).drop("stratum")
    repaired = repair_cold_start(flagged, materialize=materialize, rows=flagged.where("held_out"))
    reason = f"{level}_reason"
    moved = repaired.where("moved").select(
        *rows.columns, cold_reason(F.col("_user_cold"), F.col("_item_cold")).alias(reason))
    if materialize is not None:
        moved = materialize(moved, "moved-rows")
    none = F.lit(None).cast("string").alias(reason)
    stay = flagged.where(~F.col("held_out")).select(*rows.columns, none).unionByName(moved)
    return stay, repaired.where("held_out").select(*rows.columns, none)


def nested_split(rated: DataFrame, p: float = 0.1, outer_salt: str = "1:outer",
                 inner_salt: str = "1:inner", materialize=None) -> DataFrame:
    """Split into train, test and validation: two draws, each followed by a repair.

    Returns the input columns plus ``split`` ('train', 'test' or 'validation') and the
    repair bookkeeping columns ``outer_reason`` and ``inner_reason``: 'user', 'movie' or
    'both' when the repair at that level moved the row back, else null. ``materialize``
    writes the rows once with the first digits of both draws' keys; all else is then told from
    that table, without hashing the rows again. Columns that follow from these are cheaper to add
    to the result.
    """
    keyed = with_key_starts(rated, _outer=outer_salt, _inner=inner_salt)
    if materialize is not None:
        keyed = materialize(keyed, "split-keys")
    development, validation = _draw(keyed, p, outer_salt, "_outer", "outer", materialize)
    train, test = _draw(development, p, inner_salt, "_inner", "inner", materialize)
    parts = [part.select(*rated.columns, F.lit(name).alias("split"), "outer_reason", reason)
             for name, part, reason in (
                 ("train", train, "inner_reason"), ("test", test, "inner_reason"),
                 ("validation", validation, F.lit(None).cast("string").alias("inner_reason")))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cold_rows(split_df: DataFrame) -> DataFrame:
    """Rows that a repair moved back, one row per (level, row): level, keys, rating, reason."""
    keep = ["userId", "movieId", "rating"]
    outer = split_df.where(F.col("outer_reason").isNotNull()).select(
        F.lit("outer").alias("level"), *keep, F.col("outer_reason").alias("reason"))
    inner = split_df.where(F.col("inner_reason").isNotNull()).select(
        F.lit("inner").alias("level"), *keep, F.col("inner_reason").alias("reason"))
    return outer.unionByName(inner)


def split_summary(split_df: DataFrame) -> DataFrame:
    """Rows per split and their whole percentage of the parent set, halves to even."""
    counts = split_df.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test"),
        F.count(F.when(F.col("split") == "validation", 1)).alias("validation"))
    dev = F.col("train") + F.col("test")
    everything = dev + F.col("validation")

    def row(name, parent, n, whole):
        return F.struct(F.lit(name).alias("split"), F.lit(parent).alias("parent"),
                        n.cast("bigint").alias("n_rows"),
                        F.bround(n * 100.0 / whole, 0).cast("bigint").alias("pct"))

    return counts.select(F.inline(F.array(
        row("development", "all", dev, everything),
        row("validation", "all", F.col("validation"), everything),
        row("train", "development", F.col("train"), dev),
        row("test", "development", F.col("test"), dev))))
