"""Pack tokenised documents into as few fixed-size training sequences as possible.

Sequences are planned on the number of pieces of each length, a table of at most
``capacity`` rows whatever the corpus holds. Martello and Toth's dominance rule first fixes
small sets of pieces that no other choice can beat; best fit by falling length places the
rest. Spark then ranks the pieces of each length and looks every rank up in the plan.
"""

from __future__ import annotations

import sys
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import table
from reelstats.llm.tokens import default_rank_file, shared_encoder
from reelstats.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])

CAPACITY = 2048
END_OF_DOCUMENT = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"
# A run of equal pieces: length, first rank, count, first sequence, place in the sequence.
Run = tuple[int, int, int, int, int]


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: its token ids, then an end mark, cut only if too long.

    All pieces of a cut document but the first have ``capacity`` tokens. A null text counts
    as empty and gives one piece, the end mark.
    """
    encoder = shared_encoder(docs.sparkSession, rank_file)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder.value.encode
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (encode(text) if isinstance(text, str) else b"") + end
                n = len(ids) // 4
                start, stop, piece = 0, (n - 1) % capacity + 1, 0
                while start < n:
                    rows.append((doc_id, piece, start, stop - start,
                                 zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]
                               ).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")
                       ).mapInPandas(cut, PIECES)


class _Plan:
    """Sequences opened so far, and the runs of equal pieces placed in them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.used = dict.fromkeys(self.left, 0)
        self.runs: list[Run] = []
        self.sequences = 0

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.used[length], count, sequence, offset))
        self.used[length] += count
        self.left[length] -= count
        if not self.left[length]:
            self.lengths.remove(length)

    def open(self, members: list[int], count: int) -> None:
        """Open ``count`` sequences that each hold one piece of every length in ``members``."""
        offset = 0
        for length in members:
            self.place(length, count, self.sequences, offset)
            offset += length
        self.sequences += count

    def smallest(self, without: int, n: int) -> list[int]:
        """The n smallest pieces left, one of length ``without`` being taken."""
        found: list[int] = []
        for length in self.lengths:
            found += [length] * min(n - len(found), self.left[length] - (length == without))
            if len(found) == n:
                break
        return found

    def largest_up_to(self, room: int, taken: list[int]) -> int | None:
        """The longest piece of at most ``room`` tokens, pieces in ``taken`` being taken."""
        for i in range(bisect_right(self.lengths, room) - 1, -1, -1):
            if self.left[self.lengths[i]] > taken.count(self.lengths[i]):
                return self.lengths[i]
        return None


def _dominating(plan: _Plan, longest: int) -> list[int] | None:
    """A set of at most three pieces with the longest one that dominates all others, if any.

    A set dominates another if the other's pieces can be grouped so that each group fits in
    the place of one piece of the set.
    """
    room = plan.capacity - longest
    second = plan.largest_up_to(room, [longest])
    if second is None:
        return [longest]
    if second == room:
        return [longest, second]
    small = plan.smallest(longest, 3)
    if len(small) < 2 or small[0] + small[1] > room:
        return [longest, second]
    if len(small) == 3 and sum(small) <= room:
        return None
    # At most two more pieces fit: compare with every pair, by its longer piece.
    best_sum = best_shorter = 0
    for longer in plan.lengths[:bisect_right(plan.lengths, room)]:
        if plan.left[longer] > (longer == longest):
            shorter = plan.largest_up_to(min(longer, room - longer), [longest, longer])
            if shorter is not None:
                best_sum = max(best_sum, longer + shorter)
                best_shorter = max(best_shorter, shorter)
    if best_sum <= second:
        return [longest, second]
    third = plan.largest_up_to(room - second, [longest, second])
    if third is not None and third >= best_shorter:
        return [longest, second, third]
    return None


def _reduce(plan: _Plan) -> None:
    """Fix dominating sets, from the longest piece down, until no length offers one."""
    changed = True
    while changed:
        changed = False
        for longest in reversed(plan.lengths[:]):
            while plan.left[longest]:
                chosen = _dominating(plan, longest)
                if chosen is None:
                    break
                plan.open(chosen, min(plan.left[x] // chosen.count(x) for x in chosen))
                changed = True


def _best_fit(plan: _Plan) -> None:
    """Place what is left by falling length, each piece where the least room remains."""
    rooms: list[int] = []
    opened: dict[int, list[tuple[int, int]]] = {}

    def keep(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in opened:
                insort(rooms, room)
                opened[room] = []
            opened[room].append((first, count))

    for length in reversed(plan.lengths[:]):
        while plan.left[length]:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = opened[room].pop()
                if not opened[room]:
                    del opened[room], rooms[at]
            else:
                room = plan.capacity
                first, count = plan.sequences, -(-plan.left[length] // (room // length))
                plan.sequences += count
            copies = room // length
            full = min(count, plan.left[length] // copies)
            for i in range(copies if full else 0):
                plan.place(length, full, first, plan.capacity - room + i * length)
            keep(room - copies * length, first, full)
            rest = min(plan.left[length], copies) if full < count else 0
            for i in range(rest):
                plan.place(length, 1, first + full, plan.capacity - room + i * length)
            keep(room - rest * length, first + full, 1 if rest else 0)
            used = full + (1 if rest else 0)
            keep(room, first + used, count - used)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Run], int]:
    """Place ``counts[length]`` pieces of each length; return the runs and sequences used."""
    plan = _Plan(counts, capacity)
    _reduce(plan)
    _best_fit(plan)
    return plan.runs, plan.sequences


def pack(docs: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Assign every piece of every document a sequence and a gapless place in it.

    Repeated rows are packed as often as they come; an empty table gives no rows. Only the
    columns ``doc_id`` and ``text`` are read. ``ids_crc32`` is the checksum of a piece's ids
    as little-endian unsigned 32-bit numbers.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, rank_file, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, _ = plan_sequences(counts, capacity)
    plan = np.array(sorted(runs) or np.empty((0, 5)), dtype=np.int64)

    # Salted so that a length which many pieces share is ranked in many tasks.
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = (salted.groupBy("length", "salt").count()
              .select("length", "salt", (F.sum("count").over(
                  Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before")))
    in_salt = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (salted.withColumn("rank", F.row_number().over(in_salt) - 1)
              .join(before, ["length", "salt"])
              .select(*pieces.columns, (F.col("before") + F.col("rank")).alias("rank")))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = (plan[:, 0] << 44) + plan[:, 1]
        for batch in batches:
            rank = batch.pop("rank").to_numpy()
            run = plan[np.searchsorted(starts, (batch["length"].to_numpy() << 44) + rank,
                                       side="right") - 1]
            yield batch.assign(sequence_id=run[:, 3] + rank - run[:, 1], offset=run[:, 4])

    return ranked.mapInPandas(look_up, PLACED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents table into sequences of 2,048 tokens."""
    return pack(table(spark, folder, "documents"), default_rank_file())
