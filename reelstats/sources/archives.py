"""Zip archives of rating drops, read in parallel across archives.

The input is a binary-file listing (path, modificationTime, length, content), as
``spark.read.format("binaryFile")`` returns it. A zip cannot be split, so each archive is
opened by one Python task through ``mapInPandas``; archives are spread over tasks by the
scan, whose partitions are bounded in bytes. Members are decompressed in pieces, and lines
are emitted in Arrow batches, so a task never holds more than the archive itself.
"""

from __future__ import annotations

import io
import sys
import zipfile
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import materialize, ship_by_value

RATINGS_MEMBER = "rating-drop/ratings.dat"
MOVIES_MEMBER = "rating-drop/movies.dat"
LINES_PER_BATCH = 50_000
PIECE_BYTES = 1 << 20

LINE_SCHEMA = "path string, member string, line_no bigint, line string"
INVENTORY_SCHEMA = ("path string, readable boolean, n_members int, rating_lines bigint, "
                    "bytes bigint")


ship_by_value(sys.modules[__name__])


def _pieces(archive: zipfile.ZipFile, member):
    with archive.open(member) as source:
        while piece := source.read(PIECE_BYTES):
            yield piece


def _open(content: bytes | None) -> zipfile.ZipFile | None:
    """The archive, or None if it does not open or a member does not decompress."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for info in archive.infolist():
            for _ in _pieces(archive, info):
                pass
        return archive
    except Exception:
        return None


def _count_lines(archive: zipfile.ZipFile, member: str) -> int:
    """Lines ended by a line feed, and a last one without."""
    if member not in archive.namelist():
        return 0
    n, last = 0, b"\n"
    for piece in _pieces(archive, member):
        n, last = n + piece.count(b"\n"), piece[-1:]
    return n + (last != b"\n")


def _member_lines(members: tuple[str, ...]):
    def scan(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                archive = _open(content)
                if archive is None:
                    yield pd.DataFrame({"path": [path], "member": [None], "line_no": [0],
                                        "line": [None]})
                    continue
                for member in members:
                    if member not in archive.namelist():
                        continue
                    with io.TextIOWrapper(archive.open(member), "utf-8", "replace",
                                          newline="\n") as lines:
                        start = 1
                        while chunk := [x.removesuffix("\n")
                                        for x in islice(lines, LINES_PER_BATCH)]:
                            yield pd.DataFrame({
                                "path": path, "member": member,
                                "line_no": pd.RangeIndex(start, start + len(chunk)),
                                "line": chunk})
                            start += len(chunk)
    return scan


def _inventory(member: str):
    def describe(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                archive = _open(content)
                size = None if content is None else len(content)
                rows.append((path, False, None, None, size) if archive is None else
                            (path, True, len(archive.infolist()), _count_lines(archive, member),
                             size))
            out = pd.DataFrame(rows, columns=["path", "readable", "n_members", "rating_lines",
                                              "bytes"])
            yield out.astype({"n_members": "Int32", "rating_lines": "Int64", "bytes": "Int64"})
    return describe


def distinct_archives(archives: DataFrame) -> DataFrame:
    """One row per (path, content): a repeated path counts twice only if its bytes differ.

    Repeated paths are found from the paths alone; only their archives are shuffled.
    """
    archives = archives.select("path", "content")
    repeated = materialize(archives.groupBy("path").count().where("count > 1")
                           .select(F.col("path").alias("_repeated")), "repeated-archives")
    same = F.col("path").eqNullSafe(F.col("_repeated"))
    again = (archives.join(repeated, same, "left_semi")
             .withColumn("_sha", F.sha2("content", 256)).dropDuplicates(["path", "_sha"]))
    return archives.join(repeated, same, "left_anti").union(again.drop("_sha"))


def member_lines(archives: DataFrame, *members: str) -> DataFrame:
    """(path, member, line_no, line) for every line of the named members of every archive.

    Lines are UTF-8 text ended by a line feed only; a carriage return stays. An archive that
    does not open or decompress as a whole gives a single row with a null ``member``.
    """
    return distinct_archives(archives).mapInPandas(_member_lines(members), LINE_SCHEMA)


def inventory(archives: DataFrame, member: str = RATINGS_MEMBER) -> DataFrame:
    """Per input archive: readable, member count, lines of ``member`` and content bytes.

    ``n_members`` and ``rating_lines`` are null for an unreadable archive, and
    ``rating_lines`` is 0 when the member is absent.
    """
    return archives.select("path", "content").mapInPandas(_inventory(member),
                                                          INVENTORY_SCHEMA)
