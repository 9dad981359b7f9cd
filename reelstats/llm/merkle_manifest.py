"""Merkle manifest of a dataset: a root hash that vouches for every document.

Each document is a leaf, the leaves of a group (a language, say) form a tree of runs of eight,
and the groups' roots form one more such tree. A leaf's proof is the hashes beside its path to
the root; whoever holds the root can check a document with it.

A tree is cut into blocks of 4,096 consecutive nodes. Going up, each block is reduced to its
root, which is a node of the next table, until one node is left. Going down, the nodes of a
block are cogrouped with the one row that holds what lies beside the path from the block's root
upwards, so a single task finishes the block's proofs and folds them. No task sees more than one
block, however large a group is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import table
from reelstats.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])

FANOUT = 8
BLOCK_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

NODES = "tree string, pos long, size long, hash string"
OUTER = "tree string, pos long, left array<string>, right array<string>"
PROOFS = ("tree string, doc_id long, leaf string, subroot string, root string, "
          "proof_sha256 string, folded_root string, verified boolean")


def digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields: each its UTF-8 length, a colon and its text, or '-' if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def levels_of(size: int) -> int:
    """How often a tree's nodes are reduced within one table: to one node, or a block's root."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def reduce_nodes(hashes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block on each level, from those given to the block's root."""
    out = [hashes]
    for _ in range(levels):
        below = out[-1]
        out.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return out


def beside(levels: list[list[str]], at: int) -> Iterator[tuple[str, str]]:
    """What stands left and right of a node's path in its run, level by level."""
    for nodes in levels[:-1]:
        run = at - at % FANOUT
        yield "".join(nodes[run:at]), "".join(nodes[at + 1:run + FANOUT])
        at //= FANOUT


def numbered(nodes: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``nodes`` with their position ``pos`` in their tree and the tree's ``size``.

    Rows are dealt out in ranges, so a tree of any size is numbered by many tasks: each range
    counts its rows, and only these counts are summed in order.
    """
    ranged = materialize(nodes.repartitionByRange(tree, *order)
                         .sortWithinPartitions(tree, *order)
                         .withColumn("at", F.monotonically_increasing_id())
                         .withColumn("range", F.shiftright("at", 33)), "merkle-order")
    counts = ranged.groupBy(tree, "range").agg(F.min("at").alias("start"),
                                               F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(tree).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        tree, "range", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy(tree)).alias("size"))
    return (ranged.join(offsets, [tree, "range"])
            .withColumn("pos", F.col("at") - F.col("start") + F.col("offset"))
            .drop("at", "range", "start", "offset"))


def block_of(pos: str = "pos") -> Column:
    return F.floor(F.col(pos) / FANOUT ** BLOCK_LEVELS).cast("long").alias("block")


def block_roots(nodes: DataFrame) -> DataFrame:
    """Reduce every block of every tree to its root."""
    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        top = reduce_nodes(rows.sort_values("pos")["hash"].tolist(), levels_of(size))[-1][0]
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]],
                             "size": [-(-size // FANOUT ** BLOCK_LEVELS)], "hash": [top]})

    return nodes.groupBy("tree", block_of()).applyInPandas(reduce, NODES)


def tables_up(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes, their blocks' roots, and so on until each tree has one node."""
    tables = [nodes]
    while len(tables) == 1 or (tables[-1].agg(F.max("size")).first()[0] or 1) > 1:
        tables.append(materialize(block_roots(tables[-1].select("tree", "pos", "size", "hash")),
                                  "merkle-nodes"))
    return tables


def by_block(nodes: DataFrame):
    return nodes.withColumn("block", block_of()).groupBy("tree", "block")


def paths_down(tables: list[DataFrame], outer: DataFrame) -> DataFrame:
    """What lies beside the paths of the nodes in the first table.

    ``outer`` tells the same of the last table's.
    """
    def extend(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        levels = reduce_nodes(rows["hash"].tolist(), levels_of(int(rows["size"].iloc[0])))
        sides = [list(beside(levels, i)) for i in range(len(rows))]
        return pd.DataFrame({
            "tree": rows["tree"].tolist(), "pos": rows["pos"].tolist(),
            "left": [[a for a, _ in s] + list(above["left"].iloc[0]) for s in sides],
            "right": [[b for _, b in s] + list(above["right"].iloc[0]) for s in sides]})

    for nodes in reversed(tables[:-1]):
        outer = materialize(by_block(nodes).cogroup(
            outer.withColumnRenamed("pos", "block").groupBy("tree", "block"))
            .applyInPandas(extend, OUTER), "merkle-paths")
    return outer


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check each document's claimed hash against it.

    Takes (tree, doc_id, leaf, claimed): ``tree`` is the leaf's group, ordered bytewise, and
    ``claimed`` the hash that a reader found for the document, null if it is the leaf. Returns
    for each leaf the roots, a hash of its proof, and the root that ``claimed`` folds to.
    """
    leaves = materialize(numbered(leaves, "tree", ["doc_id", "leaf"])
                         .withColumnRenamed("leaf", "hash"), "merkle-leaves")
    tables = tables_up(leaves)
    subroots = tables[-1].select(F.lit("").alias("top"), "tree", "hash")
    groups = materialize(numbered(subroots, "top", ["tree"]).select(
        F.col("top").alias("tree"), "pos", "size", "hash", F.col("tree").alias("group")),
        "merkle-groups")
    above = tables_up(groups)
    root = above[-1].select("tree", "pos", F.array().cast("array<string>").alias("left"),
                            F.array().cast("array<string>").alias("right"))
    outer = paths_down(above, root).join(groups.select("pos", "group"), "pos").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("pos"), "left", "right")
    outer = paths_down(tables[1:], outer)
    top = above[-1].first()
    ends = tables[-1].select("tree", F.col("hash").alias("subroot"),
                             F.lit(top["hash"] if top else None).cast("string").alias("root"))
    outer = outer.join(ends, "tree").withColumnRenamed("pos", "block")

    def fold(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        hashes = rows["hash"].tolist()
        levels = reduce_nodes(hashes, levels_of(int(rows["size"].iloc[0])))
        beyond = list(zip(above["left"].iloc[0], above["right"].iloc[0]))
        proofs, folded = [], []
        for i, (leaf, claimed) in enumerate(zip(hashes, rows["claimed"])):
            node = claimed if isinstance(claimed, str) else leaf
            proof = sha256()
            for left, right in [*beside(levels, i), *beyond]:
                proof.update((left + right).encode("ascii"))
                node = digest(left + node + right)
            proofs.append(proof.hexdigest())
            folded.append(node)
        top = above["root"].iloc[0]
        return pd.DataFrame({
            "tree": rows["tree"].tolist(), "doc_id": rows["doc_id"].astype("Int64").tolist(),
            "leaf": hashes, "subroot": above["subroot"].iloc[0], "root": top,
            "proof_sha256": proofs, "folded_root": folded, "verified": [f == top for f in folded]
        }).astype({"doc_id": "Int64"})

    return (by_block(leaves).cogroup(outer.groupBy("tree", "block")).applyInPandas(fold, PROOFS))


def group_key(group: Column) -> Column:
    """A group's name such that null comes first and isn't taken for an empty name."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def verified_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of ``docs`` by language, tried on texts of which a third lost their capitals.

    Altered are the texts (A to Z only) of documents whose id, as text, has a CRC-32 that 3
    divides. Rows without an id come first in their language and aren't altered; equal ids are
    ordered by hash, so repeated rows each have their place. An empty table gives no rows. Only
    the hashed columns are read, whatever else ``docs`` holds.
    """
    docs = docs.select(*FIELDS)
    fields = [F.col(name) for name in FIELDS]
    altered = [*fields[:-1], F.translate("text", CAPITALS, CAPITALS.lower())]
    leaves = materialize(docs.select(
        group_key(F.col("lang")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_hash(*fields).alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_hash(*altered))
        .alias("claimed")), "merkle-hashes")
    return prove(leaves).drop("tree")


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, roots, proof and check of every document."""
    return verified_manifest(table(spark, folder, "documents"))
