"""Similarity join on word n-grams: a MinHash LSH forest, then exact Jaccard similarity.

Every distinct set of five-word shingles has a signature in each tree: eight labels of one byte,
packed so that their order is that of a prefix trie. Sets meet where they share a prefix. Its
length starts at the longest that lets a pair at the threshold meet with the wanted probability,
and shrinks until the recall, measured for some sets against all others, reaches the target.

Sets that meet are gathered in candidate groups and compared exactly, in blocks of bounded size.
A set goes to another block only if it meets a set there, so long chains of texts that are half
alike cost in proportion to their length. Copies are never expanded into pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import bounded_sample, table
from reelstats.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])

WIDTH = 5
THRESHOLD = 0.8
TREES = 32
DEEPEST = 8
RECALL = 0.995
MEASURED_SETS = 300
BLOCK_SHINGLES = 400_000
BLOCK_SETS = 1_500
BASE = 0x9E3779B97F4A7C15


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES,
                  recall: float = RECALL) -> int:
    """The longest prefix at which a pair at the threshold still meets often enough."""
    length = DEEPEST
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


class Shingler:
    """Sorted 64-bit hashes of a text's distinct shingles; bytes are hashed as one polynomial."""

    def __init__(self, width: int = WIDTH):
        self.width = width
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size >= len(self.powers):
            size = 1 << size.bit_length()
            steps = np.full(size, BASE, np.uint64)
            back = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.powers, self.inverse = np.multiply.accumulate(steps), np.multiply.accumulate(back)

    def shingles(self, text: str | None) -> np.ndarray:
        """Words are split at white space, in small letters. A shorter text is one shingle."""
        words = (text or "").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        data = np.frombuffer(" ".join(words).encode("utf-8", "replace"), np.uint8)
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        width = min(self.width, len(starts))
        starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
        hashed = (sums[ends] - sums[starts]) * self.inverse[starts]
        hashed ^= hashed >> np.uint64(32)
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        return np.unique(hashed ^ (hashed >> np.uint64(29)))


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that name a set of shingles."""
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _sign(docs: DataFrame, trees: int = TREES, length: int = DEEPEST) -> DataFrame:
    """Every document's shingle set, by name and size, with its labels in each tree."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, random = Shingler(), np.random.default_rng(7)
        factors = random.integers(0, 1 << 31, trees * length, np.uint32) * np.uint32(2) + 1
        masks = random.integers(0, 1 << 32, trees * length, np.uint32)
        for batch in batches:
            rows = []
            for doc_id, text, mark in zip(batch["doc_id"], batch["text"], batch["mark"]):
                found = shingler.shingles(text)
                if not len(found):
                    rows.append((doc_id, mark, None, 0, None))
                    continue
                low = (found >> np.uint64(32)).astype(np.uint32)
                least = np.full(trees * length, (1 << 32) - 1, np.uint32)
                for i in range(0, len(low), 2048):
                    np.minimum(least, ((low[i:i + 2048, None] ^ masks) * factors).min(axis=0),
                               out=least)
                labels = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
                rows.append((doc_id, mark, set_key(found), len(found),
                             labels.view(">i8").astype(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "mark", "set", "size", "labels"]
                               ).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.xxhash64("text").alias("mark")).mapInPandas(
        sign, "doc_id long, mark long, set binary, size long, labels array<long>")


def measured_recall(sets: DataFrame, threshold: float = THRESHOLD) -> list[float]:
    """The share of similar sets that meet at each prefix length from 0 to DEEPEST.

    About MEASURED_SETS sets, chosen by a hash, are held against all others. How alike two sets
    are is read from all their labels. Each chosen set with partners has the same weight.
    """
    chosen = np.array([r["labels"] for r in bounded_sample(sets, MEASURED_SETS, "set")
                       .select("labels").collect()], ">i8").reshape(-1, TREES)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = chosen.view(np.uint8)
        meets = np.zeros((len(asked), DEEPEST + 1), np.int64)
        for batch in batches:
            labels = np.array(batch["labels"].tolist(), ">i8").reshape(-1, TREES).view(np.uint8)
            for i, own in enumerate(asked):
                same = labels == own
                n = np.count_nonzero(same, axis=1)
                near = same[(n >= threshold * len(own)) & (n < len(own))]
                if len(near):
                    shared = np.logical_and.accumulate(near.reshape(-1, TREES, DEEPEST), axis=2)
                    longest = shared.sum(axis=2).max(axis=1)
                    meets[i] += (longest[:, None] >= np.arange(DEEPEST + 1)).sum(axis=0)
        found = np.flatnonzero(meets[:, 0])
        if len(found):
            yield pd.DataFrame({"asked": found, "meets": list(meets[found])})

    if not len(chosen):
        return [1.0] * (DEEPEST + 1)
    sums = (sets.select("labels").mapInPandas(measure, "asked long, meets array<long>")
            .groupBy("asked").agg(*[F.sum(F.col("meets")[i]).alias(f"m{i}")
                                    for i in range(DEEPEST + 1)]))
    shares = sums.agg(*[F.avg(F.col(f"m{i}") / F.col("m0")) for i in range(DEEPEST + 1)]).first()
    return [1.0 if share is None else share for share in shares]


def matched_length(sets: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix that reaches the recall, both as expected and as measured."""
    length, measured = prefix_length(threshold, recall=recall), measured_recall(sets, threshold)
    while length > 1 and measured[length] < recall:
        length -= 1
    return length


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of columns ``a`` and ``b`` reaches: ``node, root``.

    Alternates large-star and small-star steps until links stop changing; each pass is a
    written table, so a lost executor costs one pass.
    """
    def nearest(pairs: DataFrame) -> DataFrame:
        # Written first, so that Spark can split the many links of a hub when it joins them.
        return materialize(pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")),
                           "nearest")

    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")
                                                    )).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        large = materialize(both.join(nearest(both), "a").where("b > a")
                            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
                            "links")
        low = nearest(large)
        links = materialize(
            large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", "low")).where("a <> b").distinct(), "links")


def _linked(sizes: np.ndarray, members: np.ndarray, hashes: np.ndarray, split: int,
            threshold: float) -> np.ndarray:
    """Which of the first ``split`` sets reach the threshold with which of the others.

    A split of 0 compares all sets with each other. ``members`` names the set of each hash.
    """
    _, column, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    column, members = column[shared], members[shared]
    order = np.argsort(column, kind="stable")
    column, members = column[order], members[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    left, right = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    common = np.zeros((len(sizes[left]), len(sizes[right])), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        dense = np.zeros((len(sizes), 4096), np.float32)
        dense[members[a:b], column[a:b] - first] = 1
        common += dense[left] @ dense[right].T
    union = sizes[left, None] + sizes[None, right] - common
    return common >= threshold * union - 1e-6


def _compare(groups: DataFrame, threshold: float) -> DataFrame:
    """Compare sets inside each block pair; rows of one pair lie together.

    Returns each set's links, counting copies, and the smallest set it reaches in the block.
    """
    def solve(rows: list[tuple]) -> Iterator[pd.DataFrame]:
        if len(rows) < 2:
            return
        low, high = rows[0][1:3]
        rows = sorted(rows, key=lambda r: (r[3] != low, r[4]))
        split = sum(r[3] == low for r in rows) if low != high else 0
        # Sets of one block meet in the pair of that block with itself.
        if low != high and split in (0, len(rows)):
            return
        sizes = np.array([len(r[6]) for r in rows], np.float32)
        links = _linked(sizes, np.repeat(np.arange(len(rows)), sizes.astype(int)),
                        np.concatenate([r[6] for r in rows]), split, threshold)
        copies = np.array([r[5] for r in rows])
        if split:
            full = np.zeros((len(rows), len(rows)), bool)
            full[:split, split:] = links
            links = full | full.T
        np.fill_diagonal(links, False)
        rank = np.argsort(np.argsort(np.array([r[4] for r in rows], dtype="S32")))
        reach = rank.copy()
        while True:
            near = np.array([min(reach[row].min(), own) if row.any() else own
                             for row, own in zip(links, reach)])
            if (near == reach).all():
                break
            reach = near
        names = {k: r[4] for k, r in zip(rank, rows)}
        yield pd.DataFrame({"set": [bytes.fromhex(r[4].decode()) for r in rows],
                            "links": links @ copies,
                            "reaches": [bytes.fromhex(names[k].decode()) for k in reach]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, key, rows, seen = Shingler(), None, [], set()
        for batch in batches:
            for group, low, high, block, name, copies, text in batch[
                    ["group", "low", "high", "block", "set", "copies", "text"]
                    ].itertuples(index=False, name=None):
                if (group, low, high) != key:
                    yield from solve(rows)
                    key, rows, seen = (group, low, high), [], set()
                shingles = shingler.shingles(text)
                # Rows that repeat an id may carry another text, or the same one again.
                if name not in seen and set_key(shingles) == bytes(name):
                    seen.add(name)
                    rows.append((group, low, high, block, bytes(name).hex().encode(), copies,
                                 shingles))
        yield from solve(rows)

    return groups.mapInPandas(compare, "set binary, links long, reaches binary")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns per row ``doc_id``, ``class_id`` (the smallest id that chains of links reach) and
    ``n_links`` (other rows within the threshold, exact copies included). Texts without words
    link to nothing. Repeated rows count as copies; an empty table gives no rows.
    """
    signed = materialize(_sign(docs), "shingle-sets")
    sets = materialize(signed.where("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
        F.min(F.struct("doc_id", "mark")).alias("owner"),
        F.first("size").alias("size"), F.first("labels").alias("labels")), "distinct-sets")

    unmatched = 8 * (DEEPEST - matched_length(sets, threshold))
    in_tree = F.posexplode(F.transform("labels", lambda x: F.shiftright(x, unmatched)))
    nodes = sets.select("set", in_tree.alias("tree", "prefix"))
    meets = (nodes.groupBy("tree", "prefix").agg(F.min("set").alias("first"),
                                                 F.count("*").alias("n")).where("n > 1"))
    groups = materialize(components(
        nodes.join(meets, ["tree", "prefix"]).where(F.col("set") != F.col("first"))
        .select(F.col("set").alias("a"), F.col("first").alias("b"))), "candidates")
    members = sets.join(groups, sets["set"] == groups["node"]).drop("node")
    blocks = members.groupBy("root").agg(F.greatest(
        F.ceil(F.sum("size") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS)).alias("blocks"))
    placed = materialize(members.join(blocks, "root")
                         .withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks"))),
                         "placed")

    # Sets of a group in several blocks also go to the blocks of the sets that they meet.
    spread = placed.where("blocks > 1").select("set", "block", in_tree.alias("tree", "prefix"))
    across = materialize(spread.groupBy("tree", "prefix").agg(
        F.collect_set("block").alias("others")).where(F.size("others") > 1), "shared-prefixes")
    others = spread.join(across, ["tree", "prefix"]).groupBy("set").agg(
        F.array_distinct(F.flatten(F.collect_set("others"))).alias("others"))
    placed = placed.drop("labels").join(others, "set", "left").withColumn(
        "others", F.array_union(F.array("block"), F.coalesce("others", F.array("block"))))
    # The hash keeps rows without an id apart.
    texts = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                                 F.xxhash64("text").alias("mark")).alias("owner"), "text")
    dealt = (texts.join(placed, "owner")
             .withColumn("other", F.explode("others"))
             .select(F.col("root").alias("group"), F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "block", "set", "copies", "text")
             .repartition("group", "low", "high").sortWithinPartitions("group", "low", "high"))
    compared = materialize(_compare(dealt, threshold), "compared")

    roots = components(compared.where(F.col("set") != F.col("reaches")).select(
        F.col("set").alias("a"), F.col("reaches").alias("b")))
    links = compared.groupBy("set").agg(F.sum("links").alias("links"))
    found = (sets.select("set", "doc_id", "copies")
             .join(roots.withColumnRenamed("node", "set"), "set", "left")
             .join(links, "set", "left").withColumn("root", F.coalesce("root", "set")))
    classes = found.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    result = found.join(classes, "root").select(
        "set", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (signed.select("doc_id", "set").join(result, "set", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def similar_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the documents table."""
    return similar_documents(table(spark, folder, "documents"))


def without_copies(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep one document, the one of the smallest id, of each class of similar documents.

    Of rows that repeat an id and a text, one stays. Rows without an id can't be told apart
    and stay, one for each text.
    """
    others = (similar_documents(docs, threshold).where("doc_id <> class_id")
              .select("doc_id").distinct())
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    return (docs.join(materialize(others, "copies"), "doc_id", "left_anti")
            .withColumn("_same", F.row_number().over(same)).where("_same = 1")
            .select(*docs.columns))
