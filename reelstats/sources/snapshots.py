"""Tables stored as immutable Parquet snapshots with an append-only commit log.

Writing a new version never touches the folder being read: the new snapshot goes to a
fresh folder and becomes current only when its commit record is renamed into place. A job
that stops half way leaves the previous version current, and readers never see a partial
table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelstats.session import claim, list_json, write_json_atomically

COMMITS = "_commits"


class SnapshotTable:
    """A table folder: ``snap-*`` data folders plus ``_commits/<seq>.json`` records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> list[dict]:
        return list_json(self.spark, f"{self.root}/{COMMITS}")

    def current(self) -> dict | None:
        records = self.commits()
        return records[-1] if records else None

    def read(self) -> DataFrame | None:
        record = self.current()
        return None if record is None else self.spark.read.parquet(record["snapshot"])

    def commit(self, df: DataFrame, partition_by: tuple[str, ...] = (), **meta) -> dict:
        """Write ``df`` as a new snapshot and make it current."""
        path = f"{self.root}/snap-{uuid.uuid4().hex}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        # Of two writers, one gets the number; the other takes the next.
        seq = len(self.commits()) + 1
        while not claim(self.spark, f"{self.root}/{COMMITS}/{seq:012d}.claim"):
            seq += 1
        record = dict(meta, snapshot=path, seq=seq)
        write_json_atomically(self.spark, f"{self.root}/{COMMITS}/{seq:012d}.json", record)
        return record
