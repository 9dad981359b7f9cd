"""Mix sources to target weights with budgets that flow down a tree of groups.

A token budget is split by weight among domains, then languages, then sources. What a group
cannot fill goes to its siblings first, and only when all of them are full to the groups
above. Each leaf then takes whole epochs of its documents and a prefix of one more, in an
order seeded by the epoch. Everything here is DataFrame work, and only leaves are broadcast
if Spark finds them small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import table
from reelstats.session import materialize

LEVELS = ["domain", "lang", "source"]
TEMPERATURE = 0.7
EPOCHS = 4
SEED = 17
BUCKET_BITS = 12


def estimated_tokens(text: Column) -> Column:
    """About how many tokens a text has: one for every four bytes, and an end mark."""
    return (F.floor(F.coalesce(F.octet_length(text), F.lit(0)) / 4) + 1).cast("long")


def text_domain(text: Column) -> Column:
    """Long-form or short-form writing, by whether a text has 500 tokens or more."""
    return F.when(estimated_tokens(text) > 500, "long-form").otherwise("short-form")


def share_out(groups: DataFrame, parents: list[str], budget: Column) -> DataFrame:
    """Split each parent's budget among its groups by ``weight``, up to their ``capacity``.

    What full groups leave is split again among the others: groups are taken by how soon they
    fill, and the first that does not fill sets the level for the rest.
    """
    family = Window.partitionBy(*parents)
    by_need = family.orderBy(F.col("capacity") / F.col("weight"), *LEVELS[:len(parents)])
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
             / F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
    return (groups.withColumn("budget", budget).withColumn("level", level)
            .withColumn("level", F.max(F.when(
                F.col("level") * F.col("weight") <= F.col("capacity"), F.col("level"))).over(family))
            .withColumn("budget", F.least("capacity", F.coalesce(
                F.col("level") * F.col("weight"), F.col("capacity")))).drop("level"))


def leaf_budgets(leaves: DataFrame, total: float, epochs: int = EPOCHS) -> DataFrame:
    """The tokens that each leaf gives, from its ``tokens`` and ``weight``.

    A leaf gives at most ``epochs`` times what it has. A group's weight is the sum of its
    leaves' weights.
    """
    leaves = leaves.withColumn("capacity", F.col("tokens").cast("double") * epochs)
    granted = None
    for depth in range(1, len(LEVELS) + 1):
        keys, parents = LEVELS[:depth], LEVELS[:depth - 1]
        groups = leaves.groupBy(*keys).agg(F.sum("capacity").alias("capacity"),
                                           F.sum("weight").alias("weight"))
        if granted is None:
            granted = share_out(groups.withColumn("all", F.lit(1)), ["all"], F.lit(float(total)))
        else:
            granted = share_out(groups.join(granted.select(
                *parents, F.col("budget").alias("parent")), parents), parents, F.col("parent"))
        granted = granted.select(*keys, "budget")
    return leaves.join(granted, LEVELS)


def _order(epoch: Column, key: Column) -> Column:
    """A document's place in an epoch, from 0 to below 2**63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), epoch.cast("int"), key), 1)


def mix(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.0,
        epochs: int = EPOCHS) -> DataFrame:
    """Take documents until each leaf's budget is met; add ``copies``, how often each is used.

    The budget is ``share`` of all tokens. ``weights`` has a row of ``domain``, ``lang``,
    ``source`` and ``weight`` for each leaf that counts; without it, a leaf weighs its tokens
    to the power TEMPERATURE. Null languages and sources form leaves of their own. Documents
    that repeat an id and a text are taken together. A leaf's prefix ends where it is
    closest to the budget, before or after the document that crosses it. Documents that are not
    used are left out.
    """
    # Kept apart, a document's own columns can't clash with those used here.
    named = docs.select(F.struct("*").alias("_row"), "doc_id", "text", "lang", "source").withColumns({
        "_domain": text_domain(F.col("text")), "_lang": F.coalesce("lang", F.lit("")),
        "_source": F.coalesce("source", F.lit("")), "_tokens": estimated_tokens(F.col("text")),
        "_key": F.xxhash64("doc_id", F.octet_length("text"))})
    keys = [f"_{level}" for level in LEVELS]
    narrow = materialize(named.select(
        *[F.col(k).alias(level) for k, level in zip(keys, LEVELS)], "_tokens", "_key"), "supply")
    leaves = narrow.groupBy(*LEVELS).agg(F.sum("_tokens").alias("tokens"))
    leaves = (leaves.withColumn("weight", F.pow("tokens", F.lit(TEMPERATURE))) if weights is None
              else leaves.join(weights.where("weight > 0"), LEVELS))
    leaves = materialize(leaves, "leaves")
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * share
    plan = materialize(leaf_budgets(leaves, total, epochs).select(
        *LEVELS, F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("whole"),
        "budget", "tokens").withColumn(
        "rest", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0))),
        "budgets").select(*LEVELS, "whole", "rest")

    # Only the slice of a leaf in which its budget runs out is put in order.
    ordered = (narrow.join(plan, LEVELS).withColumn("order", _order(F.col("whole"), F.col("_key")))
               .withColumn("slice", F.shiftright("order", 63 - BUCKET_BITS)))
    slices = ordered.groupBy(*LEVELS, "slice").agg(F.sum("_tokens").alias("n"))
    running = slices.withColumn("until", F.sum("n").over(
        Window.partitionBy(*LEVELS).orderBy("slice")))
    last = (running.join(plan, LEVELS).where("until > rest")
            .groupBy(*LEVELS).agg(F.min_by(F.struct("slice", (F.col("until") - F.col("n")).alias(
                "before")), "slice").alias("cut")).select(*LEVELS, "cut.*"))
    inside = (ordered.join(last, [*LEVELS, "slice"]).groupBy(*LEVELS, "order", "before", "rest")
              .agg(F.sum("_tokens").alias("n")).withColumn("used", F.col("before") + F.sum(
                  "n").over(Window.partitionBy(*LEVELS).orderBy("order"))))
    ends = inside.where("used - n / 2 <= rest").groupBy(*LEVELS).agg(F.max("order").alias("end"))
    limits = materialize(plan.join(last, LEVELS, "left").join(ends, LEVELS, "left").select(
        *[F.col(level).alias(k) for k, level in zip(keys, LEVELS)], F.col("whole").alias("_whole"),
        # Without a last slice the whole epoch fits; without an end nothing of the slice does.
        F.when(F.col("slice").isNull(), F.lit((1 << 63) - 1)).otherwise(F.coalesce(
            "end", F.shiftleft(F.col("slice").cast("long"), 63 - BUCKET_BITS) - 1)).alias("_end")),
        "limits")
    taken = F.col("_whole") + (_order(F.col("_whole"), F.col("_key")) <= F.col("_end")).cast("int")
    return (named.join(limits, keys).withColumn("copies", taken).where("copies > 0")
            .select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != "copies"], "copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is used in a mix of as many tokens as the table has."""
    docs = table(spark, folder, "documents")
    return mix(docs).select("doc_id", "lang", "source", text_domain(F.col("text")).alias("domain"),
                            estimated_tokens(F.col("text")).alias("tokens"), "copies")
