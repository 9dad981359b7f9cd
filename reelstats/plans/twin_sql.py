"""DuckDB twins of the jobs, used by the tests to check the Spark results.

Each constant is one SQL query over the input tables registered as views under their own
names (ratings, movies, rating_lines, movie_lines). It states what the job of the same name
returns, written independently of the Spark code: windows and plain joins where the Spark
jobs use packed aggregates, bucketed draws and chained written stages.
"""

from __future__ import annotations

# ---- shared stages -------------------------------------------------------------------

CLEAN_CTE = """
clean AS (
  SELECT userId, movieId, rating, "timestamp" FROM (
    SELECT userId, movieId, rating, "timestamp",
           row_number() OVER (PARTITION BY userId, movieId
                              ORDER BY "timestamp" DESC, rating DESC) AS rn
    FROM ratings
    WHERE userId IS NOT NULL AND movieId IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
      AND "timestamp" BETWEEN 1 AND 4102444799)
  WHERE rn = 1)"""

YEAR_EXPR = """(CASE WHEN regexp_matches(
    substring({t}, greatest(length({t}) - 4, 1), length({t}) - greatest(length({t}) - 4, 1)),
    '^\\s*[+-]?[0-9]+$')
  THEN TRY_CAST(regexp_extract(
    substring({t}, greatest(length({t}) - 4, 1), length({t}) - greatest(length({t}) - 4, 1)),
    '^\\s*([+-]?[0-9]+)$', 1) AS INTEGER) END)"""

DAY_EXPR = "(DATE '1970-01-01' + CAST(floor({ts} / 86400.0) AS INTEGER))"
WEEK_EXPR = "CAST((dayofyear(" + DAY_EXPR + ") - 1) // 7 + 1 AS INTEGER)"
WDAY_EXPR = "CAST(dayofweek(" + DAY_EXPR + ") + 1 AS INTEGER)"
HOUR_EXPR = "CAST(((({ts} % 86400) + 86400) % 86400) // 3600 AS INTEGER)"

ITEMS_CTE = """
items AS (
  SELECT movieId, title, genres FROM (
    SELECT movieId, title, genres,
           row_number() OVER (PARTITION BY movieId
                              ORDER BY title ASC NULLS LAST, genres ASC NULLS LAST) AS rn
    FROM movies)
  WHERE rn = 1)"""

ENRICHED_CTE = CLEAN_CTE + "," + ITEMS_CTE + """,
enriched AS (
  SELECT c.userId, c.movieId, c.rating, c."timestamp", i.title, i.genres,
         """ + YEAR_EXPR.format(t="i.title") + """ AS year,
         """ + WEEK_EXPR.format(ts='c."timestamp"') + """ AS week,
         """ + WDAY_EXPR.format(ts='c."timestamp"') + """ AS wday,
         """ + HOUR_EXPR.format(ts='c."timestamp"') + """ AS hour
  FROM clean c LEFT JOIN items i ON c.movieId = i.movieId)"""


def _draw(source: str, salt: str, name: str) -> str:
    """A stratified draw of ``source`` as CTEs ``<name>_q``, ``<name>_s``, ``<name>``."""
    return f"""
{name}_q AS (
  SELECT list_sort(list_distinct([
    quantile_cont(rating, 0.0), quantile_cont(rating, 0.25), quantile_cont(rating, 0.5),
    quantile_cont(rating, 0.75), quantile_cont(rating, 1.0)])) AS b FROM {source}),
{name}_s AS (
  SELECT s.*,
    1 + (CASE WHEN len(q.b) > 2 AND s.rating > q.b[2] THEN 1 ELSE 0 END)
      + (CASE WHEN len(q.b) > 3 AND s.rating > q.b[3] THEN 1 ELSE 0 END)
      + (CASE WHEN len(q.b) > 4 AND s.rating > q.b[4] THEN 1 ELSE 0 END) AS stratum,
    md5(concat_ws(':', '{salt}', s.userId, s.movieId, s."timestamp",
                  CAST(s.rating * 2 AS BIGINT))) AS k
  FROM {source} s, {name}_q q),
{name} AS (
  SELECT * EXCLUDE (k, rk, sz),
         rk <= ceil(CAST(0.1 AS DOUBLE) * sz) AS held_out FROM (
    SELECT *, row_number() OVER (PARTITION BY stratum
                                 ORDER BY k, userId, movieId, "timestamp", rating) AS rk,
              count(*) OVER (PARTITION BY stratum) AS sz
    FROM {name}_s))"""


def _repair(draw: str, name: str) -> str:
    return f"""
{name}_ku AS (SELECT DISTINCT userId FROM {draw} WHERE NOT held_out),
{name}_km AS (SELECT DISTINCT movieId FROM {draw} WHERE NOT held_out),
{name} AS (
  SELECT d.*,
    d.held_out AND (u.userId IS NULL OR m.movieId IS NULL) AS moved,
    CASE WHEN NOT d.held_out THEN NULL
         WHEN u.userId IS NULL AND m.movieId IS NULL THEN 'both'
         WHEN u.userId IS NULL THEN 'user'
         WHEN m.movieId IS NULL THEN 'movie' END AS reason,
    d.held_out AND u.userId IS NOT NULL AND m.movieId IS NOT NULL AS kept_out
  FROM {draw} d LEFT JOIN {name}_ku u ON d.userId = u.userId
                LEFT JOIN {name}_km m ON d.movieId = m.movieId)"""


ENRICHED_COLUMNS = ('userId, movieId, rating, "timestamp", title, genres, year, week, wday, '
                    'hour')

SPLIT_CTE = ENRICHED_CTE + "," + _draw("enriched", "1:outer", "od") + "," + \
    _repair("od", "orep") + """,
dev AS (SELECT """ + ENRICHED_COLUMNS + """, reason AS outer_reason
        FROM orep WHERE NOT kept_out),""" + _draw("dev", "1:inner", "idr") + "," + \
    _repair("idr", "irep") + """,
nested AS (
  SELECT """ + ENRICHED_COLUMNS + """, CASE WHEN kept_out THEN 'test' ELSE 'train' END AS split,
         outer_reason, reason AS inner_reason FROM irep
  UNION ALL
  SELECT """ + ENRICHED_COLUMNS + """, 'validation' AS split, NULL AS outer_reason,
         NULL AS inner_reason FROM orep WHERE kept_out)"""

# ---- cleaning and reports ------------------------------------------------------------

CLEAN_RATINGS_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

VALIDATE_RATINGS_SQL = """
WITH known AS (SELECT DISTINCT movieId FROM movies WHERE movieId IS NOT NULL)
SELECT 'null_rating' AS issue, count(*) FILTER (WHERE rating IS NULL) AS n_rows FROM ratings
UNION ALL SELECT 'off_grid', count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN
  (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM ratings
UNION ALL SELECT 'bad_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL
  OR "timestamp" NOT BETWEEN 1 AND 4102444799) FROM ratings
UNION ALL SELECT 'unknown_movie', count(*) FROM ratings r
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.movieId = r.movieId)
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM ratings)
  - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM ratings))
UNION ALL SELECT 'repeated_pair', (SELECT count(*) FROM ratings)
  - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId FROM ratings))"""

DUPLICATE_RATINGS_REPORT_SQL = """
SELECT userId, movieId, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT r2.rating, r2."timestamp"
                   FROM ratings r2 WHERE r2.userId = r.userId AND r2.movieId = r.movieId))
         AS exact_copies
FROM ratings r GROUP BY userId, movieId HAVING count(*) >= 2"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS n_ratings, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = r.movieId)
GROUP BY movieId"""

CATALOGUE_ISSUES_SQL = """
SELECT movieId, 'duplicate_id' AS issue FROM movies GROUP BY movieId HAVING count(*) > 1
UNION SELECT movieId, 'null_title' FROM movies WHERE title IS NULL
UNION SELECT movieId, 'no_year' FROM movies
  WHERE title IS NOT NULL AND """ + YEAR_EXPR.format(t="title") + """ IS NULL
UNION SELECT movieId, 'untrimmed' FROM movies WHERE regexp_matches(title, '^[ \\t]|[ \\t]$')
UNION SELECT movieId, 'no_genres' FROM movies
  WHERE genres IS NULL OR genres = '' OR genres = '(no genres listed)'"""

JOIN_ITEMS_SQL = """
SELECT r.userId, r.movieId, r.rating, r."timestamp", m.title, m.genres
FROM ratings r LEFT JOIN movies m ON r.movieId = m.movieId"""

TITLE_YEAR_SQL = "SELECT movieId, title, " + YEAR_EXPR.format(t="title") + " AS year FROM movies"

TIME_FEATURES_SQL = ('SELECT userId, movieId, "timestamp", '
                     + WEEK_EXPR.format(ts='"timestamp"') + " AS week, "
                     + WDAY_EXPR.format(ts='"timestamp"') + " AS wday, "
                     + HOUR_EXPR.format(ts='"timestamp"') + " AS hour FROM ratings")

# ---- line files ----------------------------------------------------------------------

RATING_LINES_CTE = """
rl0 AS (
  SELECT file, line_no, line,
    CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l0
  FROM rating_lines),
rl1 AS (
  SELECT *, CASE WHEN ends_with(l0, chr(13)) THEN substr(l0, 1, length(l0) - 1) ELSE l0 END
         AS l FROM rl0),
rl2 AS (
  SELECT *, string_split(l, '::') AS parts FROM rl1),
rl3 AS (
  SELECT *,
    regexp_replace(parts[1], '^[ \\t]+|[ \\t]+$', '', 'g') AS f1,
    regexp_replace(parts[2], '^[ \\t]+|[ \\t]+$', '', 'g') AS f2,
    regexp_replace(parts[3], '^[ \\t]+|[ \\t]+$', '', 'g') AS f3,
    regexp_replace(parts[4], '^[ \\t]+|[ \\t]+$', '', 'g') AS f4
  FROM rl2),
parsed_lines AS (
  SELECT file, line_no, line,
    CASE WHEN regexp_matches(l, '^[ \\t]*$') THEN 'blank'
         WHEN len(parts) <> 4 THEN 'fields'
         WHEN NOT (regexp_matches(f1, '^[0-9]{1,18}$') AND regexp_matches(f2, '^[0-9]{1,18}$')
                   AND regexp_matches(f3, '^[0-9]+([.][0-9]+)?$')
                   AND regexp_matches(f4, '^[0-9]{1,18}$')) THEN 'number'
         WHEN NOT (TRY_CAST(f3 AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                   AND TRY_CAST(f4 AS BIGINT) BETWEEN 1 AND 4102444799) THEN 'range'
    END AS reason,
    TRY_CAST(f1 AS BIGINT) AS userId, TRY_CAST(f2 AS BIGINT) AS movieId,
    TRY_CAST(f3 AS DOUBLE) AS rating, TRY_CAST(f4 AS BIGINT) AS "timestamp"
  FROM rl3),
new_rows AS (
  SELECT file, line_no, userId, movieId, rating, "timestamp" FROM parsed_lines
  WHERE reason IS NULL)"""

INGEST_RATING_LINES_SQL = "WITH " + RATING_LINES_CTE + " SELECT * FROM new_rows"

QUARANTINE_RATING_LINES_SQL = ("WITH " + RATING_LINES_CTE
                               + " SELECT file, line_no, line, reason FROM parsed_lines"
                               + " WHERE reason IS NOT NULL")

MOVIE_LINES_CTE = """
ml0 AS (
  SELECT file, line_no, line,
    CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END
      AS l
  FROM movie_lines),
ml1 AS (
  SELECT *, strpos(l, '::') AS p1 FROM ml0),
ml2 AS (
  SELECT *,
    CASE WHEN p1 = 0 THEN l ELSE substr(l, 1, p1 - 1) END AS f1,
    CASE WHEN p1 = 0 THEN NULL ELSE substr(l, p1 + 2) END AS rest
  FROM ml1),
ml3 AS (
  SELECT *, strpos(rest, '::') AS p2 FROM ml2),
parsed_movie_lines AS (
  SELECT file, line_no, line,
    CASE WHEN regexp_matches(l, '^ *$') THEN 'blank'
         WHEN NOT regexp_matches(regexp_replace(f1, '^ +| +$', '', 'g'), '^[0-9]{1,18}$')
           THEN 'id' END AS reason,
    TRY_CAST(regexp_replace(f1, '^ +| +$', '', 'g') AS BIGINT) AS movieId,
    CASE WHEN rest IS NULL THEN '' WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END
      AS title,
    CASE WHEN rest IS NULL OR p2 = 0 THEN '' ELSE substr(rest, p2 + 2) END AS genres
  FROM ml3),
new_movies AS (
  SELECT file, line_no, movieId, title, genres FROM parsed_movie_lines WHERE reason IS NULL)"""

INGEST_MOVIE_LINES_SQL = "WITH " + MOVIE_LINES_CTE + " SELECT * FROM new_movies"

QUARANTINE_MOVIE_LINES_SQL = ("WITH " + MOVIE_LINES_CTE
                              + " SELECT file, line_no, line, reason FROM parsed_movie_lines"
                              + " WHERE reason IS NOT NULL")

UPSERT_RATINGS_SQL = "WITH " + CLEAN_CTE + "," + RATING_LINES_CTE + """,
everything AS (
  SELECT userId, movieId, rating, "timestamp", 0 AS src, '' AS file, 0 AS line_no FROM clean
  UNION ALL
  SELECT userId, movieId, rating, "timestamp", 1, file, line_no FROM new_rows)
SELECT userId, movieId, rating, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
    ORDER BY "timestamp" DESC, src DESC, file DESC, line_no DESC) AS rn FROM everything)
WHERE rn = 1"""

RESUME_RATING_INGEST_SQL = UPSERT_RATINGS_SQL

UPSERT_MOVIES_SQL = "WITH " + ITEMS_CTE + "," + MOVIE_LINES_CTE + """,
latest AS (
  SELECT movieId, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY file DESC, line_no DESC) AS rn
    FROM new_movies) WHERE rn = 1)
SELECT movieId, title, genres FROM latest
UNION ALL
SELECT movieId, title, genres FROM items i
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.movieId = i.movieId)"""

# ---- the enriched table and its profiles ----------------------------------------------

ENRICH_RATINGS_SQL = "WITH " + ENRICHED_CTE + " SELECT * FROM enriched"


def _on_enriched(select: str) -> str:
    return "WITH " + ENRICHED_CTE + "\n" + select


PREVIEW_SQL = _on_enriched("SELECT * FROM enriched ORDER BY userId, movieId LIMIT 10")
DISTINCT_COUNTS_SQL = _on_enriched(
    "SELECT count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies, "
    "count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genres "
    "FROM enriched")
GLOBAL_MEAN_SQL = _on_enriched("SELECT count(*) AS n, avg(rating) AS mu FROM enriched")
RATING_DISTRIBUTION_SQL = _on_enriched(
    "SELECT rating, count(*) AS n FROM enriched GROUP BY rating")
AVG_BY_GENRES_SQL = _on_enriched("""
SELECT genres, n, avg_rating,
       CAST(row_number() OVER (ORDER BY avg_rating DESC, genres ASC NULLS LAST) AS INTEGER)
         AS rank
FROM (SELECT genres, count(*) AS n, avg(rating) AS avg_rating FROM enriched GROUP BY genres)
WHERE n > 20000""")


def _means_sql(*keys: str) -> str:
    k = ", ".join(keys)
    return _on_enriched(
        f"SELECT {k}, count(*) AS n, avg(rating) AS avg_rating FROM enriched GROUP BY {k}")


AVG_BY_YEAR_SQL = _means_sql("year")
AVG_BY_WEEK_SQL = _means_sql("week")
AVG_BY_WEEKDAY_SQL = _means_sql("wday")
AVG_BY_HOUR_SQL = _means_sql("hour")
GENRES_YEAR_MEANS_SQL = _means_sql("genres", "year")
WEEKDAY_HOUR_MEANS_SQL = _means_sql("wday", "hour")


def _histogram_sql(values: str, log: bool) -> str:
    """Equal-width 30-bin histogram of column v of the ``values`` query."""
    edge = "pow(10, {x})" if log else "{x}"
    return _on_enriched(f"""
, vals AS ({values}),
st AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
wd AS (SELECT lo, hi, CASE WHEN hi = lo THEN 0.1 ELSE (hi - lo) / 29 END AS w FROM st),
kk AS (SELECT greatest(floor(lo / w + 0.5), ceil(v / w - 0.5 - 1e-8)) AS k
       FROM vals, wd),
lims AS (SELECT CAST(greatest(floor(lo / w + 0.5), ceil(lo / w - 0.5 - 1e-8)) AS BIGINT) AS k0,
                CAST(greatest(floor(lo / w + 0.5), ceil(hi / w - 0.5 - 1e-8)) AS BIGINT) AS k1,
                w FROM wd),
grid AS (SELECT range AS k, k0, w FROM lims, range(k0, k1 + 1))
SELECT CAST(g.k - g.k0 AS INTEGER) AS bin, {edge.format(x='(g.k - 0.5) * g.w')} AS lower,
       {edge.format(x='(g.k + 0.5) * g.w')} AS upper,
       (SELECT count(*) FROM kk WHERE kk.k = g.k) AS n
FROM grid g""").replace("WITH " + ENRICHED_CTE + "\n,", "WITH " + ENRICHED_CTE + ",")


HIST_USER_ACTIVITY_SQL = _histogram_sql(
    "SELECT log10(count(*)) AS v FROM enriched GROUP BY userId", True)
HIST_ITEM_ACTIVITY_SQL = _histogram_sql(
    "SELECT log10(count(*)) AS v FROM enriched GROUP BY movieId", True)
HIST_GENRES_ACTIVITY_SQL = _histogram_sql(
    "SELECT log10(count(*)) AS v FROM enriched GROUP BY genres", True)
HIST_YEAR_ACTIVITY_SQL = _histogram_sql(
    "SELECT log10(count(*)) AS v FROM enriched GROUP BY year", True)
HIST_USER_MEAN_SQL = _histogram_sql(
    "SELECT avg(rating) AS v FROM enriched GROUP BY userId", False)
HIST_ITEM_MEAN_SQL = _histogram_sql(
    "SELECT avg(rating) AS v FROM enriched GROUP BY movieId", False)

RATING_YEAR_EXPR = "CAST(year(" + DAY_EXPR.format(ts='"timestamp"') + ") AS INTEGER)"

HALF_STAR_SHARE_SQL = _on_enriched(f"""
SELECT {RATING_YEAR_EXPR} AS rating_year, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating <> floor(rating)) AS n_half,
       count(*) FILTER (WHERE rating <> floor(rating)) / count(*) AS share
FROM enriched GROUP BY 1""")

USER_ACTIVITY_PROFILE_SQL = _on_enriched(f"""
SELECT userId, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE rating <> floor(rating)) AS n_half_stars,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT {DAY_EXPR.format(ts='"timestamp"')}) AS active_days
FROM enriched GROUP BY userId""")

ITEM_ACTIVITY_PROFILE_SQL = _on_enriched("""
SELECT movieId, any_value(title) AS title, any_value(genres) AS genres,
       any_value(year) AS year, count(*) AS n_ratings, avg(rating) AS avg_rating,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM enriched GROUP BY movieId""")

MONTHLY_RATING_VOLUME_SQL = _on_enriched(f"""
SELECT strftime({DAY_EXPR.format(ts='"timestamp"')}, '%Y-%m') AS month,
       count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies
FROM enriched GROUP BY 1""")

TABLE_PROFILE_SQL = _on_enriched("""
SELECT * FROM (VALUES (1, 'userId', 'bigint'), (2, 'movieId', 'bigint'), (3, 'rating', 'double'),
  (4, 'timestamp', 'bigint'), (5, 'title', 'string'), (6, 'genres', 'string'),
  (7, 'year', 'int'), (8, 'week', 'int'), (9, 'wday', 'int'), (10, 'hour', 'int'))
  AS c(position, column_name, data_type)
CROSS JOIN (SELECT count(*) AS n_rows FROM enriched) t
CROSS JOIN LATERAL (SELECT CASE c.column_name
    WHEN 'userId' THEN (SELECT count(*) FILTER (WHERE userId IS NULL) FROM enriched)
    WHEN 'movieId' THEN (SELECT count(*) FILTER (WHERE movieId IS NULL) FROM enriched)
    WHEN 'rating' THEN (SELECT count(*) FILTER (WHERE rating IS NULL) FROM enriched)
    WHEN 'timestamp' THEN (SELECT count(*) FILTER (WHERE "timestamp" IS NULL) FROM enriched)
    WHEN 'title' THEN (SELECT count(*) FILTER (WHERE title IS NULL) FROM enriched)
    WHEN 'genres' THEN (SELECT count(*) FILTER (WHERE genres IS NULL) FROM enriched)
    WHEN 'year' THEN (SELECT count(*) FILTER (WHERE year IS NULL) FROM enriched)
    WHEN 'week' THEN (SELECT count(*) FILTER (WHERE week IS NULL) FROM enriched)
    WHEN 'wday' THEN (SELECT count(*) FILTER (WHERE wday IS NULL) FROM enriched)
    WHEN 'hour' THEN (SELECT count(*) FILTER (WHERE hour IS NULL) FROM enriched) END
  AS n_nulls) n""")

# ---- splits ----------------------------------------------------------------------------

STRATIFIED_SPLIT_SQL = "WITH " + ENRICHED_CTE + "," + _draw("enriched", "1:outer", "od") + \
    " SELECT userId, movieId, CAST(stratum AS INTEGER) AS stratum, held_out FROM od"

COLD_START_REPAIR_SQL = "WITH " + ENRICHED_CTE + "," + _draw("enriched", "1:outer", "od") + \
    "," + _repair("od", "orep") + \
    " SELECT userId, movieId, kept_out AS held_out, moved FROM orep"

NESTED_SPLIT_SQL = "WITH " + SPLIT_CTE + " SELECT " + ENRICHED_COLUMNS + ", split FROM nested"

SPLIT_SUMMARY_SQL = "WITH " + SPLIT_CTE + """,
c AS (SELECT count(*) FILTER (WHERE split = 'train') AS tr,
             count(*) FILTER (WHERE split = 'test') AS te,
             count(*) FILTER (WHERE split = 'validation') AS va FROM nested)
SELECT 'development' AS split, 'all' AS parent, tr + te AS n_rows,
       CAST(round_even((tr + te) * 100.0 / (tr + te + va), 0) AS BIGINT) AS pct FROM c
UNION ALL SELECT 'validation', 'all', va, CAST(round_even(va * 100.0 / (tr + te + va), 0)
  AS BIGINT) FROM c
UNION ALL SELECT 'train', 'development', tr, CAST(round_even(tr * 100.0 / (tr + te), 0)
  AS BIGINT) FROM c
UNION ALL SELECT 'test', 'development', te, CAST(round_even(te * 100.0 / (tr + te), 0)
  AS BIGINT) FROM c"""

COLD_ROWS_REPORT_SQL = "WITH " + SPLIT_CTE + """
SELECT 'outer' AS level, userId, movieId, rating, outer_reason AS reason FROM nested
WHERE outer_reason IS NOT NULL
UNION ALL
SELECT 'inner', userId, movieId, rating, inner_reason FROM nested
WHERE inner_reason IS NOT NULL"""

# ---- effects and models ------------------------------------------------------------------

EFFECT_ORDER = [("item", "movieId"), ("user", "userId"), ("genres", "genres"),
                ("year", "year"), ("week", "week"), ("wday", "wday"), ("hour", "hour")]


def _fit_sql(fit_rows: str, lambdas: str, added_back: set, depth: int) -> str:
    """CTEs fitting ``depth`` effects on ``fit_rows`` for every penalty in ``lambdas``.

    Produces CTEs mu, e_<effect> (lam, k, n, b) and r_<effect> (rows with b columns).
    """
    parts = [f"mu AS (SELECT avg(rating) AS m FROM {fit_rows})",
             f"lams AS ({lambdas})",
             f"r0 AS (SELECT f.*, l.lam FROM {fit_rows} f CROSS JOIN lams l)"]
    prev = "r0"
    for i, (effect, key) in enumerate(EFFECT_ORDER[:depth]):
        residual = "rating - mu.m"
        for earlier, _ in EFFECT_ORDER[:i]:
            residual += (" + " if earlier in added_back else " - ") + f"b_{earlier}"
        parts.append(f"e_{effect} AS (SELECT lam, {key} AS k, count(*) AS n, "
                     f"sum({residual}) / (count(*) + lam) AS b FROM {prev}, mu "
                     f"GROUP BY lam, {key})")
        parts.append(f"r_{effect} AS (SELECT p.*, e.b AS b_{effect} FROM {prev} p "
                     f"LEFT JOIN e_{effect} e ON p.lam = e.lam AND "
                     f"p.{key} IS NOT DISTINCT FROM e.k)")
        prev = f"r_{effect}"
    return ",\n".join(parts)


def _score_sql(score_rows: str, depth: int) -> str:
    """CTE ``scored`` of (lam, d, rmse) for prediction depths 1..depth of the fitted effects."""
    joins = " ".join(
        f"LEFT JOIN e_{effect} x_{effect} ON x_{effect}.lam = l.lam AND "
        f"t.{key} IS NOT DISTINCT FROM x_{effect}.k"
        for effect, key in EFFECT_ORDER[:depth])
    preds = []
    for d in range(1, depth + 1):
        pred = "mu.m" + "".join(f" + x_{e}.b" for e, _ in EFFECT_ORDER[:d])
        preds.append(f"{pred} AS p{d}")
    sel = ", ".join(preds)
    unions = " UNION ALL ".join(
        f"SELECT lam, {d} AS d, CASE WHEN count(p{d}) = count(*) THEN "
        f"sqrt(avg((rating - p{d}) * (rating - p{d}))) END AS rmse FROM sp GROUP BY lam"
        for d in range(1, depth + 1))
    return (f"sp AS (SELECT l.lam, t.rating, {sel} FROM {score_rows} t CROSS JOIN lams l "
            f"{joins} CROSS JOIN mu),\nscored AS ({unions})")


PLAIN_SIGNS = {"year", "week", "wday"}
REGULARIZED_SIGNS = {"genres", "year", "week", "wday"}
TRAIN_ROWS = "(SELECT * FROM nested WHERE split = 'train')"
TEST_ROWS = "(SELECT * FROM nested WHERE split = 'test')"
DEVELOPMENT_ROWS = "(SELECT * FROM nested WHERE split <> 'validation')"
VALIDATION_ROWS = "(SELECT * FROM nested WHERE split = 'validation')"


def _effect_rows_sql(lam: float, added_back: set) -> str:
    fit = _fit_sql(TRAIN_ROWS, f"SELECT CAST({lam} AS DOUBLE) AS lam", added_back, 7)
    rows = " UNION ALL ".join(
        f"SELECT '{e}' AS effect, CAST(k AS VARCHAR) AS key, n, b FROM e_{e}"
        for e, _ in EFFECT_ORDER)
    return "WITH " + SPLIT_CTE + ",\n" + fit + "\n" + rows


EFFECTS_PLAIN_SQL = _effect_rows_sql(0.0, PLAIN_SIGNS)
EFFECTS_REGULARIZED_SQL = _effect_rows_sql(5.0, REGULARIZED_SIGNS)

LAMBDA_GRID = "SELECT CAST(range AS DOUBLE) AS lam FROM range(0, 11)"

LAMBDA_SWEEP_SQL = ("WITH " + SPLIT_CTE + ",\n" + _fit_sql(TRAIN_ROWS, LAMBDA_GRID,
                                                           REGULARIZED_SIGNS, 7)
                    + ",\n" + _score_sql(TEST_ROWS, 7)
                    + "\nSELECT CAST(d + 8 AS INTEGER) AS model, lam AS \"lambda\", rmse FROM scored")

BEST_LAMBDA_SQL = ("WITH sweep AS (" + LAMBDA_SWEEP_SQL + "),\n"
                   "ranked AS (SELECT model, \"lambda\", rmse, row_number() OVER ("
                   "PARTITION BY model ORDER BY rmse, \"lambda\") AS rn "
                   "FROM sweep WHERE rmse IS NOT NULL)\n"
                   "SELECT m.model, r.\"lambda\", r.rmse FROM (SELECT DISTINCT model FROM sweep) m "
                   "LEFT JOIN ranked r ON r.model = m.model AND r.rn = 1")

FINAL_FIT = _fit_sql(DEVELOPMENT_ROWS, "SELECT CAST(5.0 AS DOUBLE) AS lam", REGULARIZED_SIGNS, 4)


def _final_predictions_sql(rows: str, extra: str = "") -> str:
    joins = " ".join(
        f"LEFT JOIN e_{effect} x_{effect} ON t.{key} IS NOT DISTINCT FROM x_{effect}.k"
        for effect, key in EFFECT_ORDER[:4])
    pred = "mu.m" + "".join(f" + x_{e}.b" for e, _ in EFFECT_ORDER[:4])
    return (f"preds AS (SELECT t.*{extra}, {pred} AS pred FROM {rows} t {joins} "
            f"CROSS JOIN mu)")


FINAL_VALIDATION_SQL = ("WITH " + SPLIT_CTE + ",\n" + FINAL_FIT + ",\n"
                        + _final_predictions_sql(VALIDATION_ROWS) + """
SELECT CASE WHEN count(pred) = count(*) AND count(*) > 0
            THEN sqrt(avg((rating - pred) * (rating - pred))) END AS rmse,
       count(pred) AS n_scored, count(*) AS n_rows FROM preds""")

TARGET_CHECK_SQL = ("WITH fv AS (" + FINAL_VALIDATION_SQL + ")\n"
                    "SELECT rmse, CAST(0.86490 AS DOUBLE) AS target, rmse < 0.86490 AS met "
                    "FROM fv")

RMSE_BY_RATING_VALUE_SQL = ("WITH " + SPLIT_CTE + ",\n" + FINAL_FIT + ",\n"
                            + _final_predictions_sql(VALIDATION_ROWS) + """
SELECT rating, count(*) AS n_rows, count(pred) AS n_scored, avg(pred - rating) AS mean_error,
       sqrt(avg((pred - rating) * (pred - rating))) AS rmse FROM preds GROUP BY rating""")

def _rmse_by_support_sql(key: str) -> str:
    return ("WITH " + SPLIT_CTE + ",\n" + FINAL_FIT + ",\n"
            + _final_predictions_sql(VALIDATION_ROWS) + f""",
support AS (SELECT {key}, count(*) AS c FROM nested WHERE split <> 'validation'
            GROUP BY {key})
SELECT CAST(CASE WHEN s.c IS NULL THEN -1 ELSE length(CAST(s.c AS VARCHAR)) - 1 END AS INTEGER)
         AS bucket,
       count(*) AS n_rows, count(p.pred) AS n_scored,
       sqrt(avg((p.pred - p.rating) * (p.pred - p.rating))) AS rmse
FROM preds p LEFT JOIN support s ON p.{key} = s.{key} GROUP BY 1""")


RMSE_BY_ITEM_SUPPORT_SQL = _rmse_by_support_sql("movieId")
RMSE_BY_USER_SUPPORT_SQL = _rmse_by_support_sql("userId")

PREDICT_RATINGS_SQL = ("WITH " + SPLIT_CTE + ",\n"
                       + _fit_sql(TRAIN_ROWS, "SELECT CAST(5.0 AS DOUBLE) AS lam",
                                  REGULARIZED_SIGNS, 4) + ",\n"
                       + _final_predictions_sql(TEST_ROWS)
                       + "\nSELECT userId, movieId, rating, pred FROM preds")

SCORE_NEW_LINES_SQL = ("WITH " + SPLIT_CTE + ",\n" + FINAL_FIT + ",\n" + RATING_LINES_CTE
                       + """,
new_enriched AS (
  SELECT n.*, i.genres, """ + YEAR_EXPR.format(t="i.title") + """ AS year
  FROM new_rows n LEFT JOIN items i ON n.movieId = i.movieId),
""" + _final_predictions_sql("new_enriched")
                       + "\nSELECT file, line_no, userId, movieId, rating, pred FROM preds")

PLAIN_SCORES = ("WITH " + SPLIT_CTE + ",\n" + _fit_sql(TRAIN_ROWS, "SELECT 0.0::DOUBLE AS lam",
                                                       PLAIN_SIGNS, 7)
                + ",\n" + _score_sql(TEST_ROWS, 7) + "\nSELECT d, rmse FROM scored")

MODEL_LEADERBOARD_SQL = """
WITH plain AS (""" + PLAIN_SCORES + """),
best AS (""" + BEST_LAMBDA_SQL + """),
mean_model AS (""" + "WITH " + SPLIT_CTE + """,
  mu AS (SELECT avg(rating) AS m FROM nested WHERE split = 'train')
  SELECT CASE WHEN count(*) > 0 THEN sqrt(avg((rating - mu.m) * (rating - mu.m))) END AS rmse
  FROM nested, mu WHERE split = 'test'),
labels AS (SELECT * FROM (VALUES
  (1, 'Movie'), (2, 'Movie + User'), (3, 'Movie + User + Genres'),
  (4, 'Movie + User + Genres + Year'), (5, 'Movie + User + Genres + Year + Week'),
  (6, 'Movie + User + Genres + Year + Week + Weekday'),
  (7, 'Movie + User + Genres + Year + Week + Weekday + Hour')) AS t(d, label))
SELECT 1 AS model, 'Just the Average' AS method, CAST(NULL AS DOUBLE) AS "lambda", rmse
FROM mean_model
UNION ALL
SELECT CAST(p.d + 1 AS INTEGER), l.label || ' Effect Model', CAST(NULL AS DOUBLE), p.rmse
FROM plain p JOIN labels l ON l.d = p.d
UNION ALL
SELECT b.model, 'Regularized ' || l.label || ' Effect Model (lambda = '
       || CAST(CAST(b."lambda" AS BIGINT) AS VARCHAR) || ')', b."lambda", b.rmse
FROM best b JOIN labels l ON l.d = b.model - 8"""

BEST_MODEL_SQL = ("WITH board AS (" + MODEL_LEADERBOARD_SQL + ")\n"
                  "SELECT * FROM board WHERE rmse IS NOT NULL ORDER BY rmse, model LIMIT 1")

ALL_FIT = _fit_sql("enriched", "SELECT CAST(5.0 AS DOUBLE) AS lam", REGULARIZED_SIGNS, 4)

TOP_RECOMMENDATIONS_SQL = "WITH " + ENRICHED_CTE + ",\n" + ALL_FIT + """,
candidates AS (
  SELECT m.movieId, m.title, i.b + g.b + y.b AS score
  FROM (SELECT DISTINCT movieId, title, genres, year FROM enriched) m
  JOIN e_item i ON i.k = m.movieId
  JOIN e_genres g ON g.k IS NOT DISTINCT FROM m.genres
  JOIN e_year y ON y.k IS NOT DISTINCT FROM m.year)
SELECT userId, CAST(rank AS INTEGER) AS rank, movieId, title, pred FROM (
  SELECT u.k AS userId, c.movieId, c.title, mu.m + u.b + c.score AS pred,
         row_number() OVER (PARTITION BY u.k ORDER BY round(c.score, 6) DESC, c.movieId) AS rank
  FROM e_user u CROSS JOIN candidates c CROSS JOIN mu
  WHERE NOT EXISTS (SELECT 1 FROM enriched e WHERE e.userId = u.k AND e.movieId = c.movieId))
WHERE rank <= 10"""

SIMILAR_MOVIES_SQL = "WITH " + CLEAN_CTE + """,
x AS (SELECT userId, movieId, rating - avg(rating) OVER (PARTITION BY userId) AS x FROM clean),
s AS (SELECT movieId, sum(x * x) AS s FROM x GROUP BY movieId),
pairs AS (
  SELECT a.movieId, b.movieId AS similar_id, count(*) AS n_common, sum(a.x * b.x) AS dot
  FROM x a JOIN x b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY ALL),
scored AS (
  SELECT p.movieId, similar_id, n_common,
         n_common / (n_common + 5.0) * dot / sqrt(a.s * b.s) AS similarity
  FROM pairs p JOIN s a ON a.movieId = p.movieId JOIN s b ON b.movieId = p.similar_id
  WHERE a.s > 0 AND b.s > 0)
SELECT movieId, CAST(rank AS INTEGER) AS rank, similar_id, similarity, n_common FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId
                               ORDER BY round(similarity, 6) DESC, similar_id) AS rank
  FROM scored WHERE round(similarity, 6) > 0)
WHERE rank <= 10"""


def _backtest_fit_sql() -> str:
    """CTEs of the final model's effects for every tested year, on the ratings before it."""
    parts, residual = [], "rating - m"
    joins = ""
    for effect, key in EFFECT_ORDER[:4]:
        parts.append(f"f_{effect} AS (SELECT tested, {key} AS k, "
                     f"sum({residual}) / (count(*) + 5.0) AS b FROM train{joins} GROUP BY ALL)")
        joins += (f" LEFT JOIN (SELECT tested AS t_{effect}, k AS k_{effect}, b AS b_{effect} "
                  f"FROM f_{effect}) ON t_{effect} = tested AND "
                  f"{key} IS NOT DISTINCT FROM k_{effect}")
        residual += (" + " if effect in REGULARIZED_SIGNS else " - ") + f"b_{effect}"
    return ",\n".join(parts)


YEARLY_BACKTEST_SQL = "WITH " + ENRICHED_CTE + f""",
dated AS (SELECT *, {RATING_YEAR_EXPR} AS rating_year FROM enriched),
fits AS (
  SELECT y.rating_year AS tested, avg(rating) AS m, count(*) AS n_train
  FROM (SELECT DISTINCT rating_year FROM dated) y JOIN dated d ON d.rating_year < y.rating_year
  GROUP BY ALL),
train AS (SELECT * FROM fits JOIN dated ON rating_year < tested),
""" + _backtest_fit_sql() + """
SELECT d.rating_year, n_train, count(*) AS n_test,
       count(*) FILTER (i.k IS NOT NULL AND u.k IS NOT NULL) AS n_warm,
       sqrt(avg((rating - m) ** 2)) AS rmse_mean,
       sqrt(avg((rating - m - coalesce(i.b, 0) - coalesce(u.b, 0) - coalesce(g.b, 0)
                 - coalesce(y.b, 0)) ** 2)) AS rmse
FROM dated d JOIN fits ON tested = d.rating_year
LEFT JOIN f_item i ON i.tested = d.rating_year AND i.k = d.movieId
LEFT JOIN f_user u ON u.tested = d.rating_year AND u.k = d.userId
LEFT JOIN f_genres g ON g.tested = d.rating_year AND g.k IS NOT DISTINCT FROM d.genres
LEFT JOIN f_year y ON y.tested = d.rating_year AND y.k IS NOT DISTINCT FROM d.year
GROUP BY d.rating_year, n_train"""

REFRESH_ANALYSIS_TABLE_SQL = "WITH " + ENRICHED_CTE + f""",
new_ratings AS ({UPSERT_RATINGS_SQL}),
new_catalogue AS ({UPSERT_MOVIES_SQL}),
fresh AS (
  SELECT r.userId, r.movieId, r.rating, r."timestamp", m.title, m.genres,
         {YEAR_EXPR.format(t="m.title")} AS year, {WEEK_EXPR.format(ts='r."timestamp"')} AS week,
         {WDAY_EXPR.format(ts='r."timestamp"')} AS wday,
         {HOUR_EXPR.format(ts='r."timestamp"')} AS hour
  FROM new_ratings r LEFT JOIN new_catalogue m ON m.movieId = r.movieId)
SELECT f.*, CASE WHEN e.userId IS NULL THEN 'new'
  WHEN e.rating = f.rating AND e."timestamp" = f."timestamp"
       AND e.title IS NOT DISTINCT FROM f.title AND e.genres IS NOT DISTINCT FROM f.genres
  THEN 'same' ELSE 'changed' END AS change
FROM fresh f LEFT JOIN enriched e ON e.userId = f.userId AND e.movieId = f.movieId"""


RATING_HISTORY_SQL = "WITH " + RATING_LINES_CTE + """,
moments AS (
  SELECT userId, movieId, "timestamp" AS t, rating, 1 AS new, file, line_no FROM new_rows
  UNION ALL
  SELECT userId, movieId, "timestamp", rating, 0, '', 0 FROM ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" BETWEEN 1 AND 4102444799
    AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId, t
                               ORDER BY new DESC, file DESC, line_no DESC, rating DESC) AS rn
  FROM moments)
SELECT userId, movieId, rating, t AS valid_from,
       lead(t) OVER (PARTITION BY userId, movieId ORDER BY t) AS valid_to
FROM kept WHERE rn = 1"""

MERGE_DUPLICATE_MOVIES_SQL = "WITH " + CLEAN_CTE + "," + ITEMS_CTE + f""",
named AS (SELECT movieId, trim(title, ' ') AS name FROM items WHERE movieId IS NOT NULL),
kept AS (
  SELECT movieId, min(movieId) OVER (PARTITION BY name) AS kept_id FROM named
  WHERE {YEAR_EXPR.format(t="name")} IS NOT NULL)
SELECT userId, kept_id AS movieId, rating, "timestamp", source_id FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, kept_id
                               ORDER BY "timestamp" DESC, rating DESC, source_id) AS rn
  FROM (SELECT c.userId, coalesce(k.kept_id, c.movieId) AS kept_id, c.rating, c."timestamp",
               c.movieId AS source_id
        FROM clean c LEFT JOIN kept k ON k.movieId = c.movieId))
WHERE rn = 1"""


def _promotion_sql(ratings: str) -> str:
    """Size and error on the rating drops of the final model, fitted on the named ratings."""
    error = "rating - m" + "".join(f" - coalesce(x_{e}.b, 0)" for e, _ in EFFECT_ORDER[:4])
    joins = " ".join(f"LEFT JOIN e_{e} x_{e} ON t.{key} IS NOT DISTINCT FROM x_{e}.k"
                     for e, key in EFFECT_ORDER[:4])
    return "WITH " + CLEAN_CTE + f""",
upserted AS ({UPSERT_RATINGS_SQL}),
catalogue AS ({UPSERT_MOVIES_SQL}),
known AS (SELECT movieId, genres, {YEAR_EXPR.format(t="title")} AS year FROM catalogue),
fitted AS (SELECT r.*, genres, year FROM {ratings} r LEFT JOIN known k ON k.movieId = r.movieId),
""" + _fit_sql("fitted", "SELECT CAST(5.0 AS DOUBLE) AS lam", REGULARIZED_SIGNS, 4) + "," + \
        RATING_LINES_CTE.replace("FROM rating_lines", "FROM rating_drops") + f""",
t AS (SELECT r.*, genres, year FROM new_rows r LEFT JOIN known k ON k.movieId = r.movieId)
SELECT (SELECT count(*) FROM fitted) AS n_train, count(*) AS n_test,
       sqrt(avg(({error}) ** 2)) AS rmse FROM t CROSS JOIN mu {joins}"""


PROMOTE_RETRAINED_MODEL_SQL = f"""
WITH a AS ({_promotion_sql("clean")}), b AS ({_promotion_sql("upserted")})
SELECT 'current' AS model, a.*, coalesce(a.rmse <= b.rmse, true) AS promoted FROM a, b
UNION ALL SELECT 'retrained', b.*, coalesce(b.rmse < a.rmse, false) FROM a, b"""

RECOMMENDATION_QUALITY_SQL = "WITH " + SPLIT_CTE + ",\n" + FINAL_FIT + """,
developed AS (SELECT * FROM nested WHERE split <> 'validation'),
liked AS (SELECT userId, movieId, count(*) OVER (PARTITION BY userId) AS n_liked
          FROM nested WHERE split = 'validation' AND rating >= 4),
places AS (
  SELECT 'model' AS list, m.movieId, round(i.b + g.b + y.b, 6) AS score
  FROM (SELECT DISTINCT movieId, genres, year FROM developed) m
  JOIN e_item i ON i.k = m.movieId JOIN e_genres g ON g.k IS NOT DISTINCT FROM m.genres
  JOIN e_year y ON y.k IS NOT DISTINCT FROM m.year
  UNION ALL SELECT 'popular', movieId, count(*) FROM developed GROUP BY movieId),
ranked AS (
  SELECT list, u.userId, p.movieId,
         row_number() OVER (PARTITION BY list, u.userId ORDER BY score DESC, p.movieId) AS rank
  FROM (SELECT DISTINCT userId FROM liked) u CROSS JOIN places p
  WHERE NOT EXISTS (SELECT 1 FROM developed d WHERE d.userId = u.userId AND d.movieId = p.movieId)),
hits AS (SELECT r.list, r.rank, l.n_liked FROM ranked r
         JOIN liked l ON l.userId = r.userId AND l.movieId = r.movieId),
n AS (SELECT count(DISTINCT userId) AS n_users FROM liked)
SELECT l.list, CAST(k AS INTEGER) AS k, n_users, count(h.rank) AS hits,
       count(h.rank) / nullif(k * n_users, 0) AS precision,
       coalesce(sum(1 / h.n_liked), 0) / nullif(n_users, 0) AS recall
FROM (SELECT unnest(['model', 'popular']) AS list) l CROSS JOIN range(1, 11) s(k) CROSS JOIN n
LEFT JOIN hits h ON h.list = l.list AND h.rank <= k GROUP BY l.list, k, n_users"""


def all_twins() -> dict[str, str]:
    """Every twin by job name."""
    return {
        "clean_ratings": CLEAN_RATINGS_SQL,
        "validate_ratings": VALIDATE_RATINGS_SQL,
        "duplicate_ratings_report": DUPLICATE_RATINGS_REPORT_SQL,
        "orphan_ratings": ORPHAN_RATINGS_SQL,
        "catalogue_issues": CATALOGUE_ISSUES_SQL,
        "join_items": JOIN_ITEMS_SQL,
        "title_year": TITLE_YEAR_SQL,
        "time_features": TIME_FEATURES_SQL,
        "ingest_rating_lines": INGEST_RATING_LINES_SQL,
        "quarantine_rating_lines": QUARANTINE_RATING_LINES_SQL,
        "ingest_movie_lines": INGEST_MOVIE_LINES_SQL,
        "quarantine_movie_lines": QUARANTINE_MOVIE_LINES_SQL,
        "upsert_ratings": UPSERT_RATINGS_SQL,
        "upsert_movies": UPSERT_MOVIES_SQL,
        "resume_rating_ingest": RESUME_RATING_INGEST_SQL,
        "enrich_ratings": ENRICH_RATINGS_SQL,
        "preview": PREVIEW_SQL,
        "distinct_counts": DISTINCT_COUNTS_SQL,
        "global_mean": GLOBAL_MEAN_SQL,
        "rating_distribution": RATING_DISTRIBUTION_SQL,
        "table_profile": TABLE_PROFILE_SQL,
        "avg_by_genres": AVG_BY_GENRES_SQL,
        "avg_by_year": AVG_BY_YEAR_SQL,
        "avg_by_week": AVG_BY_WEEK_SQL,
        "avg_by_weekday": AVG_BY_WEEKDAY_SQL,
        "avg_by_hour": AVG_BY_HOUR_SQL,
        "genres_year_means": GENRES_YEAR_MEANS_SQL,
        "weekday_hour_means": WEEKDAY_HOUR_MEANS_SQL,
        "hist_user_activity": HIST_USER_ACTIVITY_SQL,
        "hist_item_activity": HIST_ITEM_ACTIVITY_SQL,
        "hist_genres_activity": HIST_GENRES_ACTIVITY_SQL,
        "hist_year_activity": HIST_YEAR_ACTIVITY_SQL,
        "hist_user_mean": HIST_USER_MEAN_SQL,
        "hist_item_mean": HIST_ITEM_MEAN_SQL,
        "half_star_share": HALF_STAR_SHARE_SQL,
        "user_activity_profile": USER_ACTIVITY_PROFILE_SQL,
        "item_activity_profile": ITEM_ACTIVITY_PROFILE_SQL,
        "monthly_rating_volume": MONTHLY_RATING_VOLUME_SQL,
        "stratified_split": STRATIFIED_SPLIT_SQL,
        "cold_start_repair": COLD_START_REPAIR_SQL,
        "nested_split": NESTED_SPLIT_SQL,
        "split_summary": SPLIT_SUMMARY_SQL,
        "cold_rows_report": COLD_ROWS_REPORT_SQL,
        "effects_plain": EFFECTS_PLAIN_SQL,
        "effects_regularized": EFFECTS_REGULARIZED_SQL,
        "predict_ratings": PREDICT_RATINGS_SQL,
        "lambda_sweep": LAMBDA_SWEEP_SQL,
        "best_lambda": BEST_LAMBDA_SQL,
        "model_leaderboard": MODEL_LEADERBOARD_SQL,
        "best_model": BEST_MODEL_SQL,
        "final_validation": FINAL_VALIDATION_SQL,
        "target_check": TARGET_CHECK_SQL,
        "rmse_by_rating_value": RMSE_BY_RATING_VALUE_SQL,
        "rmse_by_item_support": RMSE_BY_ITEM_SUPPORT_SQL,
        "rmse_by_user_support": RMSE_BY_USER_SUPPORT_SQL,
        "score_new_lines": SCORE_NEW_LINES_SQL,
        "promote_retrained_model": PROMOTE_RETRAINED_MODEL_SQL,
        "recommendation_quality": RECOMMENDATION_QUALITY_SQL,
        "rating_history": RATING_HISTORY_SQL,
        "merge_duplicate_movies": MERGE_DUPLICATE_MOVIES_SQL,
        "refresh_analysis_table": REFRESH_ANALYSIS_TABLE_SQL,
        "top_recommendations": TOP_RECOMMENDATIONS_SQL,
        "similar_movies": SIMILAR_MOVIES_SQL,
        "yearly_backtest": YEARLY_BACKTEST_SQL,
    }
