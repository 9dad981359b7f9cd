"""Token ids written in training order, as binary shards of fixed stride.

Documents are tokenised, joined and cut into sequences of equal length. A keyed Feistel
network, walked until it lands inside the range, gives every sequence its own slot in a
pseudo-random order that needs no sort or table of its own. Each shard holds a range of
slots, so a training run reads files from front to back and resumes at any slot by a seek.
"""

from __future__ import annotations

import sys
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import open_folder, table
from reelstats.llm.tokens import default_rank_file, shared_encoder
from reelstats.session import new_path, ship_by_value

ship_by_value(sys.modules[__name__])

LENGTH = 1024
END_OF_TEXT = 50256
ID_BYTES = 2
SHARD_BYTES = 64 << 20
ROUNDS = 6
SEED = 20240229
STAGED = "part int, place long, doc_ids array<long>, ids binary"
BUNDLES = "shard int, slots array<long>, doc_ids array<array<long>>, ids binary"
WRITTEN = "slot long, shard int, path string, position long, doc_ids array<long>, ids_crc32 long"


def permute(index: np.ndarray, size: int, seed: int = SEED) -> np.ndarray:
    """Map each index below ``size`` to a slot of its own below ``size``."""
    half = np.uint64(max((max(size - 1, 1).bit_length() + 1) // 2, 1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS, np.uint64)
    slots = index.astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slots[outside] = (left << half) | right
        outside = slots >= np.uint64(size)
    return slots.astype(np.int64)


def sequences(docs: DataFrame, rank_file: str, length: int = LENGTH) -> DataFrame:
    """Documents, each closed by an end mark, joined and cut every ``length`` ids.

    The last sequence of a task is filled up with end marks. Null texts count as empty.
    """
    encoder = shared_encoder(docs.sparkSession, rank_file, ID_BYTES)
    stride = length * ID_BYTES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, place = TaskContext.get().partitionId(), 0
        end = END_OF_TEXT.to_bytes(ID_BYTES, "little")
        held, owners = b"", []
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                owner = None if pd.isna(doc_id) else int(doc_id)
                ids = held + encoder.value.encode(text if isinstance(text, str) else "") + end
                owners.append(owner)
                whole = len(ids) // stride * stride
                for at in range(0, whole, stride):
                    rows.append((part, place, owners, ids[at:at + stride]))
                    place, owners = place + 1, [owner]
                held = ids[whole:]
                if whole and not held:
                    owners = []
            yield as_frame(rows)
        if held:
            yield as_frame([(part, place, owners, held + end * ((stride - len(held)) // ID_BYTES))])

    def as_frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["part", "place", "doc_ids", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")
                       ).mapInPandas(cut, STAGED)


def write_shards(docs: DataFrame, folder: str, rank_file: str, length: int = LENGTH,
                 seed: int = SEED, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write all documents to ``folder`` in training order; return a row per sequence.

    A row has the sequence's slot, its shard and place there, the documents with ids in it,
    and a checksum of its bytes. Tasks that run again replace their shard by an equal one.
    An empty table writes nothing.
    """
    # The ids are most of what this job keeps on disk; they compress best with Zstandard.
    path = new_path(docs.sparkSession, "sequences")
    sequences(docs, rank_file, length).write.option("compression", "zstd").parquet(path)
    staged = docs.sparkSession.read.parquet(path)
    per_task = staged.groupBy("part").count()
    # One row for each task of the stage before.
    before = per_task.select("part", (F.sum("count").over(Window.orderBy("part"))
                                      - F.col("count")).alias("before"))
    total = staged.count()
    per_shard = max(shard_bytes // (length * ID_BYTES), 1)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Give each sequence its slot, and bundle those of one shard, which compress together."""
        compressor = zstandard.ZstdCompressor()
        for batch in batches:
            slots = permute((batch["before"] + batch["place"]).to_numpy(), total, seed)
            bundles = pd.DataFrame({"shard": slots // per_shard, "slots": slots,
                                    "doc_ids": batch["doc_ids"], "ids": batch["ids"]}
                                   ).groupby("shard").agg(list).reset_index()
            yield bundles.assign(ids=[compressor.compress(b"".join(x)) for x in bundles["ids"]])

    ordered = (staged.join(F.broadcast(before), "part").select("before", "place", "doc_ids", "ids")
               .mapInPandas(pack, BUNDLES)
               .repartitionById(max(-(-total // per_shard), 1), "shard"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # All rows of a task belong to one shard, which is as large as a shard may be.
        held = pd.concat([pd.DataFrame(columns=["shard", "slots", "doc_ids", "ids"]), *batches])
        if not len(held):
            return
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        path = f"{root}/shard-{held['shard'].iloc[0]:08d}.bin"
        slots = np.concatenate(held["slots"].tolist()).astype(np.int64)
        ids = np.empty((len(slots), length * ID_BYTES), np.uint8)
        at, order = slots % per_shard, np.argsort(slots)
        done = 0
        decompressor = zstandard.ZstdDecompressor()
        for some, packed in zip(held["slots"], held["ids"]):
            ids[at[done:done + len(some)]] = np.frombuffer(
                decompressor.decompress(packed), np.uint8).reshape(len(some), -1)
            done += len(some)
        unfinished = f"{path}.{uuid.uuid4().hex}"
        with files.open_output_stream(unfinished, compression=None) as out:
            out.write(ids.data)
        files.move(unfinished, path)
        owners = [x for some in held["doc_ids"] for x in some]
        yield pd.DataFrame({
            "slot": slots[order], "shard": held["shard"].iloc[0], "path": path,
            "position": at[order], "doc_ids": [owners[i] for i in order],
            "ids_crc32": [zlib.crc32(row.data) for row in ids]})

    return ordered.mapInPandas(write, WRITTEN)


def read_from(folder: str, slot: int, length: int = LENGTH,
              shard_bytes: int = SHARD_BYTES) -> Iterator[np.ndarray]:
    """The ids of every sequence from a slot on, in training order."""
    files, root = open_folder(folder)
    stride = length * ID_BYTES
    shard, position = divmod(slot, max(shard_bytes // stride, 1))
    while files.get_file_info(path := f"{root}/shard-{shard:08d}.bin").is_file:
        with files.open_input_file(path) as source:
            source.seek(position * stride)
            while ids := source.read(stride):
                yield np.frombuffer(ids, "<u2")
        shard, position = shard + 1, 0


def ordered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table to shards in the shared folder, in training order."""
    return write_shards(table(spark, folder, "documents"), new_path(spark, "shards"),
                        default_rank_file())
