"""Restarts, replaced and empty inputs, large ids and unfinished fits. All rows are made up."""

from __future__ import annotations

import pytest
from reelstats.session import OPEN_FILES, stage
from reelstats.sources.snapshots import SnapshotTable

LINES = "file string, line_no bigint, line string"
RATINGS = "userId long, movieId long, rating double, timestamp long"


def test_a_replaced_table_is_read_again_behind_an_address(spark, scratch):
    def read():
        return stage(spark, f"file://{scratch}", "replaced", ("numbers",), lambda:
                     spark.read.parquet(f"{scratch}/numbers.parquet")).count()

    spark.range(3).write.parquet(f"{scratch}/numbers.parquet")
    assert read() == read() == 3
    spark.range(5).write.mode("overwrite").parquet(f"{scratch}/numbers.parquet")
    assert read() == 5


def test_a_partitioned_stage_without_rows_can_be_read(spark, scratch):
    empty = stage(spark, scratch, "empty", (), lambda: spark.createDataFrame([], LINES),
                  partition_by=("file",))
    assert empty.count() == 0 and set(empty.columns) == {"file", "line_no", "line"}


def _ratings(spark, shift=0):
    return spark.createDataFrame(
        [(u + shift, m + shift, float(1 + (u * m) % 5)) for u in range(12) for m in range(9)
         if (u + m) % 4], "userId long, movieId long, rating double")


def test_two_writers_never_share_a_commit_number(spark, scratch):
    one, two = SnapshotTable(spark, scratch), SnapshotTable(spark, scratch)
    two.commits = lambda: []  # has not seen the other's commit
    records = [t.commit(spark.range(1)) for t in (one, two)]
    assert [r["seq"] for r in records] == [1, 2]


def test_parts_of_a_stage_are_written_in_one_pass(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(90).selectExpr("id", "elt(1 + id % 3, 'a', 'b', 'c') AS part")
    written = stage(spark, scratch, "parts", (), lambda: rows.mapInPandas(
        count, rows.schema), partition_by=("part",), n_parts=3)
    assert seen.value == 90
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, rows.collect()))
    assert spark.conf.get(OPEN_FILES) == "0"
