"""Rules shared by every job that accepts or rejects a rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star grid: half steps from 0.5 to 5.0.
RATING_GRID = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
# Accepted Unix seconds: from 1 up to the last second of 2099 (UTC).
MIN_TIMESTAMP = 1
MAX_TIMESTAMP = 4102444799


def on_grid(rating) -> Column:
    rating = F.col(rating) if isinstance(rating, str) else rating
    return rating.isin(RATING_GRID)


def timestamp_ok(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.between(MIN_TIMESTAMP, MAX_TIMESTAMP)


def is_half_star(rating) -> Column:
    rating = F.col(rating) if isinstance(rating, str) else rating
    return rating != F.floor(rating)
