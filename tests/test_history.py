"""The history of ratings: late lines, repeated merges and the current rows."""

from __future__ import annotations
from reelstats.plans import ingest

LINE = "file string, line_no long, userId long, movieId long, rating double, timestamp long"


def periods(rows):
    return sorted((r["userId"], r["timestamp"], r["rating"], r["valid_to"]) for r in rows.collect())


def test_open_periods_are_the_current_ratings(spark, tiny_dir):
    now = ingest.rating_history(spark, tiny_dir).where("valid_to is null").select(
        "userId", "movieId", "rating", "valid_from")
    current = ingest.upsert_ratings(spark, tiny_dir)
    assert now.exceptAll(current).count() == 0 == current.exceptAll(now).count()
