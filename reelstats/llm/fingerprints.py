"""Document fingerprints that add up: sums of wide vectors hashed from paragraphs.

A fingerprint has two vectors. One adds eight 64-bit words of each paragraph's hash modulo
2**64; it is equal for equal multisets of paragraphs, in any order. The other adds, modulo
2**32, one signed count for each run of eight characters in a paragraph, or for the whole of a
shorter one; the angle between two such sums tells how much text two documents share. Adding or removing a paragraph adds
or subtracts its vectors, so a fingerprint follows an edit without the rest of the text.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import table
from reelstats.session import ship_by_value

ship_by_value(sys.modules[__name__])

WORDS = 8
LANES = 256
RUN = 8


class Fingerprint:
    """A sum over paragraphs that supports insertion, deletion, equality and likeness."""

    def __init__(self, paragraphs: Iterable[str] = ()):
        self.exact = np.zeros(WORDS, np.uint64)
        self.lanes = np.zeros(LANES, np.uint32)
        self.insert(paragraphs)

    def insert(self, paragraphs: Iterable[str]) -> None:
        self._add(list(paragraphs), 1)

    def delete(self, paragraphs: Iterable[str]) -> None:
        self._add(list(paragraphs), -1)

    def _add(self, paragraphs: list[str], sign: int) -> None:
        if not paragraphs:
            return
        exact = np.frombuffer(b"".join(
            blake2b(p.encode("utf-8", "replace")).digest() for p in paragraphs), "<u8")
        exact = exact.reshape(-1, WORDS).sum(axis=0, dtype=np.uint64)
        # Runs that touch the line feeds between paragraphs are left out. A short paragraph is
        # filled up to one run.
        codes = np.frombuffer(("\n" * (RUN - 1)).join(
            ["", *(p and p.ljust(RUN, "\0") for p in paragraphs), ""]).encode("utf-32-le", "replace"), np.uint32)
        size = len(codes) - RUN + 1
        hashed = np.zeros(size, np.uint32)
        for k in range(RUN):
            hashed = (hashed ^ codes[k:k + size]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
        breaks = np.concatenate(([0], np.cumsum(codes == 10)))
        hashed = hashed[breaks[RUN:] == breaks[:size]]
        counts = np.bincount(hashed % (2 * LANES), minlength=2 * LANES)
        lanes = (counts[:LANES] - counts[LANES:]).astype(np.uint32)
        if sign > 0:
            self.exact, self.lanes = self.exact + exact, self.lanes + lanes
        else:
            self.exact, self.lanes = self.exact - exact, self.lanes - lanes

    def likeness(self, other: Fingerprint) -> float:
        """1 for equal fingerprints, else the cosine between the summed counts, from 0."""
        if (self.exact == other.exact).all():
            return 1.0
        a, b = (f.lanes.astype(np.int32).astype(np.float64) for f in (self, other))
        scale = np.sqrt((a @ a) * (b @ b))
        return float(min(max(a @ b / scale, 0.0), 1.0)) if scale else 0.0

    def __str__(self) -> str:
        return base64.b64encode(self.exact.tobytes() + self.lanes.astype("<u4").tobytes()
                                ).decode("ascii")


def paragraphs(text: str) -> list[str]:
    """The lines of a text; an empty text has none."""
    return text.split("\n") if text else []


def edit_tail(text: str, donor: str) -> str:
    """Replace the last third of a text's characters by as many from the donor's beginning."""
    third = len(text) // 3
    return text[:len(text) - third] + donor[:third]


def follow_edit(before: Fingerprint, text: str, edited: str) -> Fingerprint:
    """The fingerprint of the edited text, from that of the old one and what changed."""
    old, new = paragraphs(text), paragraphs(edited)
    same = 0
    for a, b in zip(old, new):
        if a != b:
            break
        same += 1
    out = Fingerprint()
    out.exact, out.lanes = before.exact, before.lanes
    out.delete(old[same:])
    out.insert(new[same:])
    return out


def in_ranges(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents out in about ``parts`` ranges of falling ``doc_id``, in order.

    A range is followed by rows marked ``guest``: copies of the document that opens the next
    range, or for the last range the very first one. So each task knows what follows each of
    its own documents. Null ids come last; equal ids are ordered by text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(parts)],
                                         100 * parts).alias("cuts"),
                     F.max("doc_id").alias("top")).first()
    openers = sorted(set(found["cuts"] or ()) - {found["top"]})
    last = len(openers)
    cuts = np.array(openers, np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        out = np.full(len(ids), last)
        out[known] = last - np.searchsorted(cuts, ids[known].to_numpy(np.int64), side="left")
        return pd.Series(out)

    opener = (F.when(F.col("doc_id") == found["top"], last)
              .when(F.col("doc_id").isin(openers), F.col("own") - 1))
    return (docs.withColumn("own", range_of("doc_id"))
            .select("doc_id", "text", F.explode(F.array_compact(F.array(
                F.struct(F.col("own").alias("part"), F.lit(False).alias("guest")),
                F.when(opener.isNotNull() & F.lit(last > 0), F.struct(
                    opener.cast("int").alias("part"), F.lit(True).alias("guest")))))).alias("to"))
            .select("to.*", "doc_id", "text")
            .repartitionById(last + 1, "part")
            .sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"), "text"))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edit of it that borrows from the next document.

    Documents follow each other by falling ``doc_id``, and the first follows the last. The
    edit is described at ``edit_tail``. A null text counts as empty; repeated rows each have
    a result; an empty table gives no rows.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = held = None

        def result(row, after) -> tuple:
            (doc_id, text, own), (_, donor, other) = row, after
            edited = edit_tail(text, donor)
            follows = follow_edit(own, text, edited)
            return (doc_id, len(text), sha256(edited.encode("utf-8", "replace")).hexdigest(),
                    str(own), str(follows), own.likeness(follows), own.likeness(other))

        for batch in batches:
            rows = []
            for guest, doc_id, text in zip(batch["guest"], batch["doc_id"], batch["text"]):
                if guest and held is None:
                    continue
                row = (doc_id, text, Fingerprint(paragraphs(text)))
                if held is not None:
                    rows.append(result(held, row))
                first = first or row
                held = None if guest else row
            yield as_frame(rows)
        if held is not None:
            yield as_frame([result(held, first)])

    def as_frame(rows: list[tuple]) -> pd.DataFrame:
        names = [field.split()[0] for field in RESULT.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_ranges(docs, parts).mapInPandas(compare, RESULT)


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edits, with likenesses."""
    return compare_with_edits(table(spark, folder, "documents"))
