"""Raw text files and zip archives, built here and compared row by row."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from reelstats.plans import ingest
from reelstats.sources import archives as A
from reelstats.sources import raw_files as R

RATINGS = "1::7::4::1000\n2::7::x::1000\r\n\n3::8::4.5::2000"
MOVIES = "7::B (1990)::Drama\n7::A (1990)::Comedy\nzz::C::D\n"


def zipped(*members) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members:
            archive.writestr(name, text)
    return out.getvalue()


GOOD = zipped((A.RATINGS_MEMBER, RATINGS), (A.MOVIES_MEMBER, MOVIES))


@pytest.fixture()
def archives(spark, scratch):
    """Good, cut-short, memberless, missing and repeated archives."""
    rows = [("good", GOOD), ("cut", GOOD[:-30]), ("bare", zipped(("README", "x"), ("B", "y"))),
            ("none", None), ("twice", GOOD), ("twice", GOOD),
            ("twice", zipped((A.RATINGS_MEMBER, "9::9::1::9\n")))]
    df = spark.createDataFrame(rows, "path string, content binary").selectExpr(
        "path", "timestamp'2010-01-01' as modificationTime", "length(content) as length", "content")
    df.write.parquet(f"{scratch}/archives.parquet")
    return scratch


def test_member_lines_of_all_kinds_of_archives(spark, archives):
    got = sorted(map(tuple, ingest.scan_archive_members(spark, archives).collect()))
    lines = list(enumerate(["1::7::4::1000", "2::7::x::1000\r", "", "3::8::4.5::2000"], 1))
    assert got == sorted([(path, i, x) for path in ("good", "twice") for i, x in lines]
                         + [("twice", 1, "9::9::1::9")])


def test_archive_rows_and_problems(spark, archives):
    ratings = ingest.archive_ratings(spark, archives).where("path = 'good'").collect()
    assert sorted(map(tuple, ratings)) == [("good", 1, 1, 7, 4.0, 1000), ("good", 4, 3, 8, 4.5, 2000)]
    movies = ingest.archive_movies(spark, archives).where("path = 'good'").collect()
    assert sorted(map(tuple, movies)) == [("good", 1, 7, "B (1990)", "Drama"),
                                          ("good", 2, 7, "A (1990)", "Comedy")]
    problems = ingest.archive_problems(spark, archives).where("path <> 'twice'").collect()
    assert {(r.path, r.member, r.line_no, r.reason) for r in problems} == {
        ("good", A.RATINGS_MEMBER, 2, "number"), ("good", A.RATINGS_MEMBER, 3, "blank"),
        ("good", A.MOVIES_MEMBER, 3, "id"),
        ("cut", None, None, "unreadable"), ("none", None, None, "unreadable")}


def test_inventory_counts_every_member(spark, archives):
    got = {(r.path, r.readable, r.n_members, r.rating_lines)
           for r in ingest.archive_inventory(spark, archives).collect()}
    assert got == {("good", True, 2, 4), ("cut", False, None, None), ("bare", True, 2, 0),
                   ("none", False, None, None), ("twice", True, 2, 4), ("twice", True, 1, 1)}


def test_lines_of_long_files_are_numbered_across_blocks(spark, scratch):
    # Invented lines; odd names and line ends must come back unchanged.
    texts = {"a b+c%.dat": [f"row {i}\r" for i in range(3000)],
             "deep/é.dat": ["", "x y", "", "last"]}
    os.mkdir(f"{scratch}/deep")
    for name, lines in texts.items():
        with open(f"{scratch}/{name}", "wb") as out:
            out.write("\n".join(lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = R.text_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got)) == sorted(
        (name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


def test_folder_of_text_files_and_archives(spark, scratch):
    with open(f"{scratch}/new.dat", "w") as out:
        out.write("5::7::3::3000\nbad\n5::9::3::3000\n")
    for name, content in (("good.zip", GOOD), ("cut.zip", GOOD[:-30])):
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(content)
    got = ingest.load_raw_folder(spark, scratch, f"{scratch}/problems").collect()
    assert {tuple(r) for r in got} == {
        ("text", "new.dat", 1, 5, 7, 3.0, 3000, "A (1990)", "Comedy"),
        ("text", "new.dat", 3, 5, 9, 3.0, 3000, None, None),
        ("zip", "good.zip", 1, 1, 7, 4.0, 1000, "A (1990)", "Comedy"),
        ("zip", "good.zip", 4, 3, 8, 4.5, 2000, None, None)}
    problems = spark.read.parquet(f"{scratch}/problems").collect()
    assert {(r.source, r.line_no, r.reason) for r in problems} == {
        ("new.dat", 2, "fields"), ("good.zip", 2, "number"), ("good.zip", 3, "blank"),
        ("good.zip", 3, "id"), ("cut.zip", None, "unreadable")}


def test_late_archives_merge_by_latest_time_then_position(spark, scratch):
    spark.createDataFrame([(1, 7, 1.0, 1000), (2, 7, 2.0, 5000), (4, 4, 4.0, 4)],
                          "userId long, movieId long, rating double, timestamp long"
                          ).write.parquet(f"{scratch}/ratings.parquet")
    late = [("b", zipped((A.RATINGS_MEMBER, "1::7::3::1000\n1::7::5::1000\n2::7::5::4999\n"))),
            ("a", zipped((A.RATINGS_MEMBER, "1::7::2::1000\n6::6::2::6\n"))), ("cut", GOOD[:-30])]
    spark.createDataFrame(late, "path string, content binary").selectExpr(
        "path", "timestamp'2010-01-01' as modificationTime", "length(content) as length", "content"
    ).write.parquet(f"{scratch}/late_archives.parquet")
    want = {(1, 7, 5.0, 1000), (2, 7, 2.0, 5000), (4, 4, 4.0, 4), (6, 6, 2.0, 6)}
    for _ in range(2):
        merged = ingest.archive_ratings_merge(spark, scratch, f"{scratch}/store")
        assert {tuple(r) for r in merged.collect()} == want
