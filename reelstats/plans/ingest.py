"""Jobs that land raw rating data: line files, zip archives, merges and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.calendar import utc_year
from reelstats.functions.titles import title_year as year_of
from reelstats.operators import cleaning as C
from reelstats.operators import enrich as N
from reelstats.operators import file_ingest as FI
from reelstats.operators import history as H
from reelstats.operators import same_movies as SM
from reelstats.operators import upsert as U
from reelstats.plans import stages
from reelstats.plans.stages import store_folder
from reelstats.session import materialize, new_path, stage
from reelstats.sources import archives as A
from reelstats.sources import lines as L
from reelstats.sources import raw_files as R
from reelstats.sources import tables as T
from reelstats.sources.parts import PartTable
from reelstats.sources.snapshots import SnapshotTable


# ---- raw ratings and catalogue -------------------------------------------------------

def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid current rating per (userId, movieId), written as the cleaned table."""
    return stages.clean(spark, base_dir)


def validate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.validate_ratings(T.ratings(spark, base_dir), T.movies(spark, base_dir))


def duplicate_ratings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.duplicate_ratings_report(T.ratings(spark, base_dir))


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.orphan_ratings(T.ratings(spark, base_dir), T.movies(spark, base_dir))


def catalogue_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.catalogue_issues(T.movies(spark, base_dir))


def join_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw rating with title and genres attached, unknown movies kept."""
    return N.join_items(T.ratings(spark, base_dir), T.movies(spark, base_dir))


def title_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.with_title_year(T.movies(spark, base_dir))


def time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings = T.ratings(spark, base_dir).select("userId", "movieId", "timestamp")
    return N.with_time_features(ratings)


# ---- line files ----------------------------------------------------------------------

def parsed_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating lines parsed once and written partitioned by outcome (valid / quarantined)."""
    def build():
        parsed = L.with_parsed_rating(T.rating_lines(spark, base_dir))
        return parsed.select(
            "file", "line_no", "line", "_p.userId", "_p.movieId", "_p.rating",
            "_p.timestamp", F.col("_p.reason").alias("reason"),
            F.when(F.col("_p.reason").isNull(), "valid").otherwise("quarantined")
            .alias("outcome"))
    return stage(spark, base_dir, "rating-lines", ("rating_lines",), build,
                 partition_by=("outcome",))


def ingest_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rating lines as typed rows, with their file and line number."""
    parsed = parsed_rating_lines(spark, base_dir)
    return parsed.where(F.col("outcome") == "valid").select(
        "file", "line_no", "userId", "movieId", "rating", "timestamp")


def quarantine_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating line that fails parsing or validation, with the first reason."""
    parsed = parsed_rating_lines(spark, base_dir)
    return parsed.where(F.col("outcome") == "quarantined").select(
        "file", "line_no", "line", "reason")


def parsed_movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    def build():
        parsed = L.parse_movie_lines(T.movie_lines(spark, base_dir))
        return parsed.select(
            "file", "line_no", "line", "_p.movieId", "_p.title", "_p.genres",
            F.col("_p.reason").alias("reason"),
            F.when(F.col("_p.reason").isNull(), "valid").otherwise("quarantined")
            .alias("outcome"))
    return stage(spark, base_dir, "movie-lines", ("movie_lines",), build,
                 partition_by=("outcome",))


def ingest_movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parsed_movie_lines(spark, base_dir)
    return parsed.where(F.col("outcome") == "valid").select(
        "file", "line_no", "movieId", "title", "genres")


def quarantine_movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parsed_movie_lines(spark, base_dir)
    return parsed.where(F.col("outcome") == "quarantined").select(
        "file", "line_no", "line", "reason")


# ---- archives ------------------------------------------------------------------------

def _archive_lines(spark: SparkSession, base_dir: str, *members: str,
                   table: str = "archives") -> DataFrame:
    """Lines of the members, written once; unreadable archives have a null member."""
    return stage(spark, base_dir, f"{table}-lines", (table,),
                 lambda: A.member_lines(T.archives(spark, base_dir, table), *members),
                 params=members, partition_by=("member",))


def _lines_of(spark: SparkSession, base_dir: str, member: str, table: str = "archives"
              ) -> DataFrame:
    members = (A.RATINGS_MEMBER, A.MOVIES_MEMBER)
    lines = _archive_lines(spark, base_dir, *(members if member in members else (member,)),
                           table=table)
    return lines.where(F.col("member") == member).select("path", "line_no", "line")


def scan_archive_members(spark: SparkSession, base_dir: str,
                         member: str = A.RATINGS_MEMBER) -> DataFrame:
    """Lines of one named member of every readable archive."""
    return _lines_of(spark, base_dir, member)


def archive_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.inventory(T.archives(spark, base_dir))


def archive_ratings(spark: SparkSession, base_dir: str, table: str = "archives") -> DataFrame:
    """Valid rating rows of every archive's ratings member, with their source position."""
    return L.rating_rows(_lines_of(spark, base_dir, A.RATINGS_MEMBER, table),
                         position=("path", "line_no"))


def archive_movies(spark: SparkSession, base_dir: str, table: str = "archives") -> DataFrame:
    """Valid catalogue rows of every archive's catalogue member."""
    return L.movie_rows(_lines_of(spark, base_dir, A.MOVIES_MEMBER, table),
                        position=("path", "line_no"))


def archive_problems(spark: SparkSession, base_dir: str, table: str = "archives") -> DataFrame:
    """What the archive jobs leave out: invalid lines, and archives that can't be read.

    One row per invalid line of the ratings and catalogue members, with its first reason; an
    unreadable archive has the reason 'unreadable' and no member or line.
    """
    lines = _archive_lines(spark, base_dir, A.RATINGS_MEMBER, A.MOVIES_MEMBER, table=table)
    position = ("path", "member", "line_no")
    unreadable = lines.where(F.col("member").isNull()).select(
        "path", "member", F.lit(None).cast("bigint").alias("line_no"), "line",
        F.lit("unreadable").alias("reason"))
    return (L.rating_quarantine(lines.where(F.col("member") == A.RATINGS_MEMBER), position)
            .unionByName(L.movie_quarantine(lines.where(F.col("member") == A.MOVIES_MEMBER),
                                            position))
            .unionByName(unreadable))


# ---- raw folders ---------------------------------------------------------------------

def load_raw_folder(spark: SparkSession, folder: str, problems: str | None = None) -> DataFrame:
    """Ratings of the ``.dat`` text files and ``.zip`` archives in a folder and below it.

    Returns each valid rating line with its ``format`` ('text' or 'zip'), ``source`` (the path
    below the folder) and ``line_no``, and with the title and genres that the archives'
    catalogues give the movie. Invalid lines and unreadable archives are written as Parquet to
    ``problems``, by default a new folder under the shared one.
    """
    zipped = materialize(A.member_lines(R.zip_files(spark, folder), A.RATINGS_MEMBER,
                                        A.MOVIES_MEMBER), "zip-lines")

    def member(name: str) -> DataFrame:
        return zipped.where(F.col("member") == name).select(
            F.lit("zip").alias("format"), F.col("path").alias("source"), "line_no", "line")

    position = ("format", "source", "line_no")
    parsed = materialize(L.parse_rating_lines(
        R.text_lines(spark, folder).select(F.lit("text").alias("format"), "*")
        .unionByName(member(A.RATINGS_MEMBER))), "raw-ratings")
    unreadable = zipped.where(F.col("member").isNull()).select(
        F.lit("zip").alias("format"), F.col("path").alias("source"),
        F.lit(None).cast("bigint").alias("line_no"), "line", F.lit("unreadable").alias("reason"))
    (parsed.where(F.col("_p.reason").isNotNull())
     .select(*position, "line", F.col("_p.reason").alias("reason"))
     .unionByName(L.movie_quarantine(member(A.MOVIES_MEMBER), position))
     .unionByName(unreadable).write.parquet(problems or new_path(spark, "raw-problems")))
    # Written first, so that Spark can split a movie with very many ratings in the join.
    items = materialize(C.one_row_per_movie(L.movie_rows(member(A.MOVIES_MEMBER), position))
                        .select("movieId", "title", "genres"), "raw-items")
    return (parsed.where(F.col("_p.reason").isNull())
            .select(*position, "_p.userId", "_p.movieId", "_p.rating", "_p.timestamp")
            .join(items, "movieId", "left")
            .select(*position, "userId", "movieId", "rating", "timestamp", "title", "genres"))


# ---- merges --------------------------------------------------------------------------

def _merged_ratings(spark: SparkSession, base_dir: str, root: str, incoming: DataFrame
                    ) -> DataFrame:
    """The stored cleaned ratings, brought up to date with incoming rows."""
    table = PartTable(spark, root, U.PAIR)
    table.start(lambda: stages.clean(spark, base_dir))
    table.merge(lambda stored: U.rating_changes(stored, incoming), U.upsert_ratings)
    return table.read()


def upsert_ratings(spark: SparkSession, base_dir: str, store_dir: str | None = None
                   ) -> DataFrame:
    """Merge the valid new rating lines into the stored cleaned ratings, latest winning.

    The stored table lives in ``store_dir``. The first run fills it with the cleaned ratings;
    each merge then writes only the parts of the table that its lines change.
    """
    return _merged_ratings(spark, base_dir, store_dir or store_folder(
        spark, base_dir, "ratings-parts"), ingest_rating_lines(spark, base_dir))


def archive_ratings_merge(spark: SparkSession, base_dir: str, store_dir: str | None = None
                          ) -> DataFrame:
    """Merge the ratings of late archives into the stored cleaned ratings, latest winning.

    Works as ``upsert_ratings`` does, with a line known by its archive and line number. What
    the archives hold besides is listed by ``archive_problems`` of ``late_archives``.
    """
    late = archive_ratings(spark, base_dir, "late_archives").withColumnRenamed("path", "file")
    return _merged_ratings(spark, base_dir, store_dir or store_folder(
        spark, base_dir, "archives-parts"), late)


def upsert_movies(spark: SparkSession, base_dir: str, store_dir: str | None = None
                  ) -> DataFrame:
    """Merge parsed catalogue lines into the stored catalogue, one current row per id."""
    table = PartTable(spark, store_dir or store_folder(spark, base_dir, "movies-parts"),
                      ["movieId"])
    table.start(lambda: C.one_row_per_movie(T.movies(spark, base_dir)).select(
        "movieId", "title", "genres"))
    lines = ingest_movie_lines(spark, base_dir)
    table.merge(lambda stored: U.movie_changes(stored, lines), U.upsert_movies)
    return table.read()


def rating_history(spark: SparkSession, base_dir: str, store_dir: str | None = None
                   ) -> DataFrame:
    """Every rating a user ever gave a movie, with the period it held.

    New rating lines are merged into the stored history in ``store_dir``. The ratings table as
    it was at any moment is the rows that were valid then; ``valid_to`` is null for current ones.
    """
    table = PartTable(spark, store_dir or store_folder(spark, base_dir, "history-parts"), U.PAIR)
    table.start(lambda: H.first_history(T.ratings(spark, base_dir)))
    lines = ingest_rating_lines(spark, base_dir)
    table.merge(lambda stored: H.history_changes(stored, lines), H.apply_changes)
    return table.read().select("userId", "movieId", "rating",
                               F.col("timestamp").alias("valid_from"), "valid_to")


def merge_duplicate_movies(spark: SparkSession, base_dir: str, store_dir: str | None = None
                           ) -> DataFrame:
    """The cleaned ratings with movies that are listed under several ids brought under one.

    Writes the merged ids, each with the id kept, and the ratings as tables in ``store_dir``.
    """
    root = store_dir or store_folder(spark, base_dir, "one-id-per-movie")
    same = materialize(SM.same_movies(T.movies(spark, base_dir)), "same-movies")
    SnapshotTable(spark, f"{root}/ids").commit(same.where("movieId <> kept_id"))
    merged = SM.under_one_id(stages.clean(spark, base_dir), same)
    return spark.read.parquet(SnapshotTable(spark, f"{root}/ratings").commit(merged)["snapshot"])


def refresh_analysis_table(spark: SparkSession, base_dir: str, store_dir: str | None = None
                           ) -> DataFrame:
    """Bring the stored enriched ratings up to date with new rating and catalogue lines.

    Returns the table with ``change``: 'new' for pairs that it lacked before, 'changed' for rows
    that differ in any column, else 'same'. A corrected title or genres changes all rows of its
    movie. The table is cut into parts by movie; parts without such changes are not written.
    Invalid lines are set aside as ``quarantine_rating_lines`` and ``quarantine_movie_lines``
    list them.

    ``store_dir`` holds the table from one refresh to the next. Without it, a new table is filled
    with the enriched ratings and refreshed once.
    """
    table = PartTable(spark, store_dir or new_path(spark, "analysis-table"), ["movieId"])
    # Kept with each row is what the refresh that last wrote it did to it.
    table.start(lambda: stages.enriched(spark, base_dir).withColumn("change", F.lit("same")))
    lines = ingest_rating_lines(spark, base_dir)
    items = materialize(U.upsert_movies(T.movies(spark, base_dir), ingest_movie_lines(
        spark, base_dir)).withColumn("year", year_of("title")), "items")
    listed = items.select("movieId", F.struct("title", "genres").alias("_listed"))
    values = [c for c in N.ENRICHED_COLUMNS if c not in U.PAIR]

    def changes(stored: DataFrame) -> DataFrame:
        corrected = (stored.select("movieId", "title", "genres").distinct()
                     .join(listed, "movieId")
                     .where(~F.col("_listed").eqNullSafe(F.struct("title", "genres"))))
        return U.rating_changes(stored, lines).unionByName(corrected.select("movieId"),
                                                           allowMissingColumns=True)

    def apply(stored: DataFrame, found: DataFrame) -> DataFrame:
        ratings = U.upsert_ratings(stored, found.where(F.col("userId").isNotNull()))
        now = N.with_time_features(ratings.join(items, "movieId", "left"))
        before = stored.select(*U.PAIR, F.struct(*values).alias("_before"))
        change = (F.when(F.col("_before").isNull(), "new")
                  .when(F.col("_before").eqNullSafe(F.struct(*values)), "same")
                  .otherwise("changed"))
        return now.join(before, U.PAIR, "left").select(*N.ENRICHED_COLUMNS, change.alias("change"))

    written = table.merge(changes, apply)
    return table.read().withColumn("change", F.when(table.part().isin(written), F.col("change"))
                                   .otherwise("same"))


def resume_rating_ingest(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                         stop_after: int | None = None) -> DataFrame:
    """Apply rating line files one at a time to the cleaned ratings, resumably."""
    root = store_dir or store_folder(spark, base_dir, "ratings-ingest")
    return FI.apply_rating_files(spark, T.rating_lines(spark, base_dir),
                                 stages.clean(spark, base_dir), root, stop_after)


# ---- exports -------------------------------------------------------------------------

def write_by_rating_year(enriched: DataFrame, target: str) -> None:
    """Write enriched rows partitioned by UTC year of rating, replacing only those years."""
    (enriched.withColumn("rating_year", utc_year("timestamp"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("rating_year").parquet(target))


def export_enriched_by_year(spark: SparkSession, base_dir: str, target: str | None = None
                            ) -> DataFrame:
    target = target or store_folder(spark, base_dir, "enriched-by-year")
    write_by_rating_year(stages.enriched(spark, base_dir), target)
    return spark.read.parquet(target).select(*N.ENRICHED_COLUMNS, "rating_year")
