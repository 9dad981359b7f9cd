"""Resumable file ingest, streams, partition-replacing export and snapshot tables.

All rating lines here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from reelstats.plans.ingest import write_by_rating_year
from reelstats.sources.lines import rating_rows
from reelstats.sources.snapshots import SnapshotTable

LINE_SCHEMA = "file string, line_no bigint, line string"
BASE_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"

FILES = {
    "in/a.dat": ["1::10::4::100", "2::10::3.5::110", "bad line", "1::11::2::105",
                 "3::12::5::120"],
    "in/b.dat": ["1::10::2::100", "2::10::4.0::300", "", "4::13::1::90", "1::11::2::105"],
    "in/c.dat": ["1::10::5::400", "5::14::0,5::10", "5::14::0.5::10", "2::10::4::300"],
}


def _lines(spark, names=None):
    rows = [(f, i + 1, line) for f, lines in FILES.items() if names is None or f in names
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _base(spark):
    return spark.createDataFrame([(1, 10, 3.0, 200), (2, 10, 1.0, 300), (9, 99, 2.0, 50)],
                                 BASE_SCHEMA)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def _land(spark, folder, name):
    _lines(spark, [name]).coalesce(1).write.mode("append").parquet(folder)


def test_export_replaces_only_present_years(spark, scratch):
    year_s = 31536000
    rows = [(1, 1, 4.0, 1 * year_s + 10), (2, 1, 3.0, 2 * year_s + 10),
            (3, 1, 2.0, 2 * year_s + 20)]
    cols = "userId bigint, movieId bigint, rating double, timestamp bigint"
    target = os.path.join(scratch, "by-year")
    write_by_rating_year(spark.createDataFrame(rows, cols), target)
    write_by_rating_year(spark.createDataFrame([(4, 1, 5.0, 2 * year_s + 30)], cols), target)
    got = {(r.userId, r.rating_year) for r in spark.read.parquet(target).collect()}
    assert got == {(1, 1971), (4, 1972)}
    write_by_rating_year(spark.createDataFrame([(4, 1, 5.0, 2 * year_s + 30)], cols), target)
    assert spark.read.parquet(target).count() == 2


def test_snapshot_table_commits_in_order(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "t"))
    assert table.read() is None
    table.commit(spark.range(3))
    table.commit(spark.range(5), note="second")
    assert table.read().count() == 5
    assert [c["seq"] for c in table.commits()] == [1, 2]
