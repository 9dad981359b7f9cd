"""Resumable, file-at-a-time application of rating line files to a ratings table.

Files are taken in ascending name order. One pass parses every file not yet committed and
writes valid rows and quarantined lines to a fresh attempt folder, partitioned by file.
Then, file by file in name order, a commit record naming that file's partitions is renamed
into place; a file is therefore applied whole or not at all, and the lines table is
scanned once per run, not once per file. A stopped job is simply started again:
committed files are skipped and uncommitted ones are parsed again into a new attempt
folder (folders of an attempt that never committed are never read).

The stored table is the merge of the base table with every committed file. Because the
merge rule is a maximum over a total order, merging the committed files together equals
applying them one at a time, so the cost per file is the size of the file, not of the table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.upsert import upsert_ratings
from reelstats.session import list_json, write_json_atomically
from reelstats.sources.lines import with_parsed_rating
from reelstats.sources.snapshots import SnapshotTable

APPLIED = "_applied"
PARSED_SCHEMA = ("line_no bigint, line string, userId bigint, movieId bigint, rating double, "
                 "timestamp bigint, reason string, file string")


class IngestStopped(RuntimeError):
    """Raised when a run is told to stop after a number of files (used to test resuming)."""


def _record_name(file: str) -> str:
    return hashlib.sha1(file.encode("utf-8")).hexdigest() + ".json"


def applied_files(spark: SparkSession, root: str) -> dict[str, dict]:
    return {rec["file"]: rec for rec in list_json(spark, f"{root}/{APPLIED}")}


def apply_rating_files(spark: SparkSession, lines: DataFrame, base: DataFrame, root: str,
                       stop_after: int | None = None) -> DataFrame:
    """Apply every file of ``lines`` (file, line_no, line) to ``base``; return the table.

    ``stop_after`` stops the run with :class:`IngestStopped` after that many newly
    committed files. The final table is committed as a snapshot of ``root/table`` once all
    files are applied; a rerun after completion commits nothing new.
    """
    root = root.rstrip("/")
    done = applied_files(spark, root)
    # The list of file names is small: one entry per landed file.
    files = sorted(r[0] for r in lines.select("file").distinct().collect())
    pending = [f for f in files if f not in done]
    if pending:
        attempt = f"{root}/attempts/{uuid.uuid4().hex}"
        todo = lines.where(F.col("file").isin(pending))
        parsed = with_parsed_rating(todo).select(
            "file", "line_no", "line", "_p.userId", "_p.movieId", "_p.rating",
            "_p.timestamp", F.col("_p.reason").alias("reason"))
        parsed.write.partitionBy("file").parquet(attempt)
        for newly, name in enumerate(pending):
            if stop_after is not None and newly >= stop_after:
                raise IngestStopped(f"stopped before {name}")
            record = {"file": name, "attempt": attempt}
            write_json_atomically(spark, f"{root}/{APPLIED}/{_record_name(name)}", record)
            done[name] = record
    table = SnapshotTable(spark, f"{root}/table")
    covered = sorted(done)
    current = table.current()
    if current is not None and current.get("files") == covered:
        return spark.read.parquet(current["snapshot"])
    merged = merged_table(spark, base, [done[f] for f in covered])
    record = table.commit(merged, files=covered)
    return spark.read.parquet(record["snapshot"])


def _committed_rows(spark: SparkSession, records: list[dict]) -> DataFrame | None:
    """Parsed lines of the committed files, read with partition pruning on ``file``."""
    by_attempt: dict[str, list[str]] = {}
    for rec in records:
        by_attempt.setdefault(rec["attempt"], []).append(rec["file"])
    # With a schema, names such as 9 and 10 stay text.
    parts = [spark.read.schema(PARSED_SCHEMA).parquet(folder).where(F.col("file").isin(names))
             for folder, names in sorted(by_attempt.items())]
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def merged_table(spark: SparkSession, base: DataFrame, records: list[dict]) -> DataFrame:
    """``base`` merged with the valid rows of the committed files."""
    rows = _committed_rows(spark, records)
    if rows is None:
        return base.select("userId", "movieId", "rating", "timestamp")
    incoming = rows.where(F.col("reason").isNull()).select(
        "file", "line_no", "userId", "movieId", "rating", "timestamp")
    return upsert_ratings(base, incoming)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame | None:
    """Invalid lines of every committed file, with their reasons."""
    rows = _committed_rows(spark, list_json(spark, f"{root.rstrip('/')}/{APPLIED}"))
    if rows is None:
        return None
    return rows.where(F.col("reason").isNotNull()).select("file", "line_no", "line",
                                                          "reason")
