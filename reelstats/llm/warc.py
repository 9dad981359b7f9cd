"""WARC archives compressed with Zstandard: writing, and reading record by record.

An archive begins with a skippable frame that holds a compression dictionary, followed by one
frame per record. Pages with the payload of another page are stored as revisit records, which
name that page and hold no payload. The reader checks versions, headers, lengths and digests.

Archives made elsewhere can be read too: their dictionary may be compressed itself, and they may
hold records of any type. A table without rows gives no archives, and no archives no records.
"""

from __future__ import annotations

import re
import struct
import sys
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1
from typing import BinaryIO

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import bounded_sample, open_folder, table
from reelstats.session import materialize, new_path, ship_by_value

ship_by_value(sys.modules[__name__])

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = struct.pack("<I", zstandard.MAGIC_NUMBER)
DICTIONARY_BYTES = 64_000
SAMPLE_PAGES = 400
SAMPLE_CHARS = 20_000
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEEDED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode("ascii")


def agrees(declared: str | None, data: bytes) -> bool:
    """Whether data has the declared SHA-1, in base32 or hex; others can't be checked."""
    method, _, value = (declared or "").partition(":")
    return method.lower() != "sha1" or value.upper() in (digest(data),
                                                         sha1(data).hexdigest().upper())


def record_bytes(page_id: int | None, url: str | None, payload: bytes, date: str,
                 refers_to: int | None = None) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names a page."""
    head = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode("ascii")
    block = head + payload if refers_to is None else head
    # Line ends and blanks can't stand in a header value.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
               "WARC-Date": date, "WARC-Target-URI": target,
               "WARC-Payload-Digest": f"sha1:{digest(payload)}",
               "WARC-Block-Digest": f"sha1:{digest(block)}"}
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    headers |= {"Content-Type": "application/http; msgtype=response",
                "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        """Read one whole record; raises ValueError where it breaks the format."""
        head, gap, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8", "replace").split("\r\n")
        if not gap or not re.fullmatch(r"WARC/1\.\d", version):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        for line in lines:
            name, colon, value = line.partition(":")
            if not colon:
                raise ValueError(f"not a header: {line[:80]!r}")
            headers[name.strip().lower()] = value.strip()
        if missing := [name for name in NEEDED if name not in headers]:
            raise ValueError(f"missing headers: {missing}")
        if len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
            raise ValueError(f"{headers['warc-record-id']}: wrong length")
        record = cls(headers, rest[:-4])
        if not agrees(headers.get("warc-block-digest"), record.block):
            raise ValueError(f"{headers['warc-record-id']}: wrong block digest")
        return record

    @staticmethod
    def _page(address: str | None) -> int | None:
        number = re.fullmatch(r"<urn:page:(-?\d+)>", address or "")
        return int(number[1]) if number else None

    def row(self) -> tuple:
        """The record as a row of RECORD.

        The payload is what follows the HTTP headers, or the whole block of a record without
        any. A revisit's payload is null; its length is what its HTTP headers say, or null.
        """
        head, payload, told = b"", self.block, self.headers.get("warc-payload-digest")
        if self.headers.get("content-type", "").lower().startswith("application/http"):
            head, _, payload = self.block.partition(b"\r\n\r\n")
        stated = re.search(rb"\r\nContent-Length: *(\d+)", head, re.I)
        kind, length = self.headers["warc-type"], int(stated[1]) if stated else None
        if kind == "revisit":
            payload = None
        else:
            # Crawlers store encoded or cut payloads beside the length and digest of whole ones.
            whole = (b"\r\ntransfer-encoding:" not in head.lower()
                     and "warc-truncated" not in self.headers)
            if kind == "response" and whole and (length not in (None, len(payload))
                                                 or not agrees(told, payload)):
                raise ValueError(f"{self.headers['warc-record-id']}: wrong payload")
            length, told = len(payload), told or f"sha1:{digest(payload)}"
        return (self._page(self.headers["warc-record-id"]), self.headers.get("warc-target-uri"),
                kind, self._page(self.headers.get("warc-refers-to")), length,
                told and told.removeprefix("sha1:"), payload)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Records of an archive, one frame at a time; a cut-off archive raises ValueError."""
    data, dictionary = source.read(READ_BYTES), None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < size + 8:
            more = source.read(size + 8 - len(data))
            if not more:
                raise ValueError("the archive ends within its dictionary")
            data += more
        known, data = data[8:size + 8], data[size + 8:]
        if known.startswith(FRAME_MAGIC):
            known = zstandard.ZstdDecompressor().decompressobj().decompress(known)
        dictionary = zstandard.ZstdCompressionDict(known)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(READ_BYTES):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := source.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
        data = frame.unused_data
        yield Record.parse(b"".join(parts))


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the beginnings of about SAMPLE_PAGES pages; empty if they are too few."""
    sample = bounded_sample(pages.where("html <> ''"), SAMPLE_PAGES, "html")
    texts = [r[0].encode() for r in sample.select(F.substring("html", 1, SAMPLE_CHARS)).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of every row to archives; return their paths.

    Of pages with equal payloads, the one with the largest id is stored and the others refer
    to it; rows that repeat that id are stored too. A task that runs again writes new files,
    and only files of finished tasks are returned, so readers see each record once.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    dictionary = spark.sparkContext.broadcast(train_dictionary(pages))
    same = (pages.groupBy(F.sha1(F.col("html").cast("binary")).alias("sha1"))
            .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1")
            .select("sha1", "stored"))
    joined = (pages.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
              .join(materialize(same, "payloads"), "sha1", "left")
              .select("page_id", "url", "html", F.when(
                  ~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        known = dictionary.value
        packer = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(known) if known else None)
        out, path, size = None, "", 0
        for batch in batches:
            for page_id, url, html, refers in zip(
                    *(batch[c].astype(object).where(batch[c].notna(), None) for c in batch)):
                if out is None:
                    path, size = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
                    out = files.open_output_stream(path, compression=None)
                    if known:
                        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(known)) + known)
                frame = packer.compress(record_bytes(
                    None if page_id is None else int(page_id), url, html.encode(), date,
                    None if refers is None else int(refers)))
                out.write(frame)
                size += len(frame)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path]})

    return materialize(joined.mapInPandas(write, "path string"), "archives")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives that column ``path`` names, on the folder's file system."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = open_folder(folder)
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                with files.open_input_stream(path, compression=None) as source:
                    for record in read_records(source):
                        row = record.row()
                        rows.append(row if payloads else (*row[:-1], None))
                        size += len(record.block) if payloads else 100
                        if size > 16 * READ_BYTES:
                            yield as_frame(rows, names)
                            rows, size = [], 0
                yield as_frame(rows, names)

    def as_frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype(
            {"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})

    tasks = max(archives.count(), 1)
    return archives.repartition(tasks).mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages table to archives in the shared folder, and read them back."""
    target = new_path(spark, "warc")
    archives = write_archives(table(spark, folder, "pages"), target, "1970-01-01T00:00:00Z")
    return read_archives(archives, target, payloads=False).drop("payload")
