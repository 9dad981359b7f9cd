"""Stored tables in parts: merges touch few files, and merges at the same time lose nothing."""

from __future__ import annotations
from reelstats.plans import ingest

RATINGS = "userId long, movieId long, rating double, timestamp long"
LINES = RATINGS + ", file string, line_no long"


def test_a_second_refresh_changes_nothing(spark, tiny_dir, scratch):
    first = ingest.refresh_analysis_table(spark, tiny_dir, scratch)
    marks = {r["change"] for r in first.select("change").distinct().collect()}
    assert marks == {"new", "changed", "same"}
    files, rows = sorted(first.inputFiles()), first.drop("change").collect()
    again = ingest.refresh_analysis_table(spark, tiny_dir, scratch)
    assert sorted(again.inputFiles()) == files
    assert sorted(again.drop("change").collect(), key=str) == sorted(rows, key=str)
    assert [r[0] for r in again.select("change").distinct().collect()] == ["same"]
