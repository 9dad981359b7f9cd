"""Small helpers that the corpus operators share."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import ship_by_value

ship_by_value(sys.modules[__name__])

CHUNK_CHARS = 2_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Shared:
    """An object sent to every executor once, with its class, which they needn't have installed."""

    def __init__(self, spark: SparkSession, value):
        self._sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    def __getstate__(self) -> dict:
        return {"_sent": self._sent, "_value": None}

    @property
    def value(self):
        if self._value is None:
            self._value = pickle.loads(self._sent.value)
        return self._value


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of ids whose crc32, as text, leaves 2 when divided by 4."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def bounded_sample(df: DataFrame, rows: int, key: str) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``.

    The choice depends on the key alone, so a task that runs again picks the same rows.
    """
    n = df.count()
    if n <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 40))
                    < int((1 << 40) * rows / n))


def chunks(texts: Iterable[str | None], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts (null as empty) in lists of at most ``limit`` characters, or one text.

    Keeps the numpy arrays made from a batch small however long its texts are.
    """
    held: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def open_folder(path: str) -> tuple[FileSystem, str]:
    """A file system that Python tasks can use, and the path on it, for a folder's address."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if path.startswith("/"):
        return LocalFileSystem(), path
    return FileSystem.from_uri(path)
