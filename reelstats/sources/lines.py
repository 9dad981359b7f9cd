"""Parsers for raw '::'-delimited rating and catalogue lines, with quarantine reasons.

Both parsers are pure column expressions, so parsing runs inside whole-stage generated code
in the scan tasks, and the valid rows and the quarantine come from the same projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.ratings import MAX_TIMESTAMP, MIN_TIMESTAMP, on_grid

BOM = "\ufeff"
# Field patterns of a rating line: ids and timestamp are 1-18 ASCII digits; a rating is
# digits with an optional '.' and fraction digits. '\z' anchors at the very end, so a
# stray line terminator inside a field never passes.
ID_PATTERN = r"^[0-9]{1,18}\z"
RATING_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
BLANK_PATTERN = r"^[ \t]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_one_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.char_length(text) - 1)) \
        .otherwise(text)


def drop_one_leading_bom(text: Column) -> Column:
    return F.when(text.startswith(BOM), text.substr(F.lit(2), F.char_length(text))) \
        .otherwise(text)


def _trim_blanks(field: Column) -> Column:
    return F.btrim(field, F.lit(" \t"))


def parse_rating_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` plus a struct ``_p`` (userId, movieId, rating, timestamp, reason).

    The line loses one leading byte-order mark and one trailing carriage return, then must
    split on '::' into exactly four fields that, trimmed of spaces and tabs, match their
    patterns, with the rating on the half-star grid and the timestamp in range. ``reason``
    is null for a valid line, else the first failing check: 'blank', 'fields', 'number' or
    'range'. Typed values are null unless the line is valid.

    Each step is its own projection, so the cleaned line is split once and each field is
    trimmed once per row instead of once per condition that reads it.
    """
    original = lines.columns
    staged = (lines
              .withColumn("_clean", drop_one_trailing_cr(drop_one_leading_bom(F.col(line))))
              .withColumn("_parts", F.split(F.col("_clean"), "::", -1))
              .withColumns({f"_f{i}": _trim_blanks(F.get(F.col("_parts"), i))
                            for i in range(4)}))
    staged = staged.withColumns({
        "_shape_ok": (F.col("_f0").rlike(ID_PATTERN) & F.col("_f1").rlike(ID_PATTERN)
                      & F.col("_f2").rlike(RATING_PATTERN) & F.col("_f3").rlike(ID_PATTERN)),
        "_rating": F.col("_f2").try_cast("double"),
        "_ts": F.col("_f3").try_cast("bigint"),
        "_blank": F.col("_clean").rlike(BLANK_PATTERN),
        "_n": F.size(F.col("_parts"))})
    reason = (F.when(F.col("_blank"), "blank")
              .when(F.col("_n") != 4, "fields")
              .when(~F.col("_shape_ok"), "number")
              .when(~(on_grid(F.col("_rating"))
                      & F.col("_ts").between(MIN_TIMESTAMP, MAX_TIMESTAMP)), "range"))
    staged = staged.withColumn("_reason", reason)
    valid = F.col("_reason").isNull()
    return staged.select(*original, F.struct(
        F.when(valid, F.col("_f0").try_cast("bigint")).alias("userId"),
        F.when(valid, F.col("_f1").try_cast("bigint")).alias("movieId"),
        F.when(valid, F.col("_rating")).alias("rating"),
        F.when(valid, F.col("_ts")).alias("timestamp"),
        F.col("_reason").alias("reason")).alias("_p"))


def parse_movie_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` plus a struct ``_p`` (movieId, title, genres, reason).

    One trailing carriage return is removed; the line splits on '::' into at most three
    fields, the last keeping any further '::', missing fields empty. The first field,
    trimmed of spaces, must be 1-18 ASCII digits. ``reason`` is 'blank' for an empty or
    all-space line, 'id' for a bad id field, null for a valid line. Title and genres are
    kept exactly as written.
    """
    original = lines.columns
    staged = (lines.withColumn("_clean", drop_one_trailing_cr(F.col(line)))
              .withColumn("_parts", F.split(F.col("_clean"), "::", 3))
              .withColumn("_id", F.btrim(F.get(F.col("_parts"), 0), F.lit(" "))))
    reason = (F.when(F.col("_clean").rlike(r"^ *\z"), "blank")
              .when(~F.col("_id").rlike(ID_PATTERN), "id"))
    staged = staged.withColumn("_reason", reason)
    valid = F.col("_reason").isNull()
    return staged.select(*original, F.struct(
        F.when(valid, F.col("_id").try_cast("bigint")).alias("movieId"),
        F.when(valid, F.coalesce(F.get(F.col("_parts"), 1), F.lit(""))).alias("title"),
        F.when(valid, F.coalesce(F.get(F.col("_parts"), 2), F.lit(""))).alias("genres"),
        F.col("_reason").alias("reason")).alias("_p"))


def with_parsed_rating(lines: DataFrame, line: str = "line") -> DataFrame:
    return parse_rating_lines(lines, line)


def rating_rows(lines: DataFrame, position=("file", "line_no"), line: str = "line"
                ) -> DataFrame:
    """Valid rating lines as typed rows, keeping their position columns; repeats kept."""
    parsed = with_parsed_rating(lines, line)
    return parsed.where(F.col("_p.reason").isNull()).select(
        *position, "_p.userId", "_p.movieId", "_p.rating", "_p.timestamp")


def rating_quarantine(lines: DataFrame, position=("file", "line_no"), line: str = "line"
                      ) -> DataFrame:
    """Invalid rating lines, unchanged, with the first reason they fail."""
    parsed = with_parsed_rating(lines, line)
    return parsed.where(F.col("_p.reason").isNotNull()).select(
        *position, line, F.col("_p.reason").alias("reason"))


def movie_rows(lines: DataFrame, position=("file", "line_no"), line: str = "line"
               ) -> DataFrame:
    """Valid catalogue lines as typed rows (movieId, title, genres)."""
    parsed = parse_movie_lines(lines, line)
    return parsed.where(F.col("_p.reason").isNull()).select(
        *position, "_p.movieId", "_p.title", "_p.genres")


def movie_quarantine(lines: DataFrame, position=("file", "line_no"), line: str = "line"
                     ) -> DataFrame:
    """Catalogue lines that give no row, unchanged, with the reason."""
    parsed = parse_movie_lines(lines, line)
    return parsed.where(F.col("_p.reason").isNotNull()).select(
        *position, line, F.col("_p.reason").alias("reason"))
