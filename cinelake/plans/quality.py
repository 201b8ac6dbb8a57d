"""Reports over the catalog tables and the clean view: matrices, profiles and data issues.

All are single-pass aggregations with map-side partial aggregation; where a key can be
hot (one title holds a large share of alternate titles) the data is reduced to distinct
pairs before any join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.numbers import round_half_away
from cinelake.functions.text import split_trimmed
from cinelake.operators.components import connected_components
from cinelake.operators.filters import MovieFilter, is_known, is_public_movie
from cinelake.operators.lists import explode_list
from cinelake.operators.merge import key_present
from cinelake.operators.skew import spread_join
from cinelake.plans.movies import _CLEAN_MOVIES_CTE, movie_rows
from cinelake.schemas import (
    AKAS_KEY,
    DEFAULT_YEARS,
    GENRE_PLACEHOLDER,
    MENU_GENRES,
    REGION_PLACEHOLDER,
    SLIDER_YEARS,
    TITLE_KEY,
    VIEW_KEY,
)


def genre_year_matrix(view: DataFrame) -> DataFrame:
    """Rows per (release_year, genre piece) over the whole view."""
    rows = view.where(F.col("release_year").isNotNull() & is_known("genres", GENRE_PLACEHOLDER))
    return (
        explode_list(rows.select("release_year", "genres"), "genres", "genre")
        .groupBy("release_year", "genre")
        .agg(F.count(F.lit(1)).alias("total_movies"))
    )


def region_year_matrix(view: DataFrame) -> DataFrame:
    """Rows per (release_year, region) over the whole view; a region counts once per row."""
    rows = view.where(F.col("release_year").isNotNull() & is_known("available_regions", REGION_PLACEHOLDER))
    return (
        explode_list(rows.select("release_year", "available_regions"), "available_regions", "region_code",
                     distinct_per_row=True)
        .groupBy("release_year", "region_code")
        .agg(F.count(F.lit(1)).alias("total_movies"))
    )


def genre_pairs(view: DataFrame, f: MovieFilter = MovieFilter()) -> DataFrame:
    """Rows listing both genres of each unordered pair, within the filter.

    Pairs are formed inside one row's own (short) genre list, never across rows.
    """
    rows = f.apply(view).where(is_known("genres", GENRE_PLACEHOLDER))
    pieces = F.array_distinct(split_trimmed("genres"))
    pairs = F.flatten(
        F.transform(pieces, lambda a: F.transform(F.filter(pieces, lambda b: b > a),
                                                 lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))))
    )
    return (
        rows.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("total_movies"))
    )


def runtime_by_genre(view: DataFrame, f: MovieFilter = MovieFilter()) -> DataFrame:
    """Per genre piece within the filter: rows, mean, least and greatest runtime."""
    rows = f.apply(view).where(F.col("runtime_mins").isNotNull() & is_known("genres", GENRE_PLACEHOLDER))
    return (
        explode_list(rows.select("runtime_mins", "genres"), "genres", "genre")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.avg("runtime_mins").alias("avg_runtime"),
            F.min("runtime_mins").alias("min_runtime"),
            F.max("runtime_mins").alias("max_runtime"),
        )
    )


def approx_runtime_quantiles(view: DataFrame, f: MovieFilter = MovieFilter(),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile runtime per genre piece and overall.

    percentile_approx's rank error is at most n / accuracy (0.01% of a group by default).
    """
    rows = f.apply(view).where(F.col("runtime_mins").isNotNull())
    q = F.percentile_approx("runtime_mins", [0.5, 0.9], accuracy)
    per_genre = (
        explode_list(rows.where(is_known("genres", GENRE_PLACEHOLDER)).select("runtime_mins", "genres"),
                     "genres", "genre")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movies"), q.alias("q"))
    )
    overall = rows.agg(F.count(F.lit(1)).alias("movies"), q.alias("q")).select(
        F.lit(None).cast("string").alias("genre"), "movies", "q"
    ).where(F.col("movies") > 0)
    return per_genre.unionByName(overall).select(
        "genre", "movies",
        F.col("q")[0].cast("long").alias("median_runtime"),
        F.col("q")[1].cast("long").alias("p90_runtime"),
    )


def titles_per_region(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """Distinct catalog titles, and movies, with an alternate title in each region."""
    pairs = (
        akas.where(F.col("region").isNotNull() & F.col("titleId").isNotNull())
        .select("region", "titleId")
        .distinct()
    )
    kinds = (
        titles.where(F.col("tconst").isNotNull())
        .groupBy(F.col("tconst").alias("titleId"))
        .agg(F.max(F.coalesce(is_public_movie(), F.lit(False))).alias("is_movie"))
    )
    return (
        pairs.join(kinds, "titleId")
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("titles"), F.count(F.when(F.col("is_movie"), 1)).alias("movies"))
    )


def approx_titles_per_region(akas: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct title ids per region (relative std. error rsd)."""
    return (
        akas.where(F.col("region").isNotNull() & F.col("titleId").isNotNull())
        .groupBy("region")
        .agg(F.approx_count_distinct("titleId", rsd).cast("long").alias("approx_titles"))
    )


def year_anomalies(titles: DataFrame) -> DataFrame:
    """Rows with a missing or unusable start year, all four issues always present."""
    lo, hi = SLIDER_YEARS
    movie = F.coalesce(is_public_movie(), F.lit(False))
    issues = [
        ("null_start", F.col("startYear").isNull()),
        ("before_1890", F.col("startYear") < lo),
        ("after_2026", F.col("startYear") > hi),
        ("end_before_start", F.col("endYear") < F.col("startYear")),
    ]
    aggs = []
    for name, cond in issues:
        c = F.coalesce(cond, F.lit(False))
        aggs += [F.count(F.when(c, 1)).alias(f"{name}_t"), F.count(F.when(c & movie, 1)).alias(f"{name}_m")]
    counted = titles.agg(*aggs)
    return counted.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(n).alias("issue"), F.col(f"{n}_t").alias("titles"), F.col(f"{n}_m").alias("movies"))
                for n, _ in issues
            ])
        ).alias("r")
    ).select("r.*")


def genre_vocabulary(titles: DataFrame) -> DataFrame:
    """Every distinct genre token with title and movie counts and menu matches."""
    rows = titles.where(is_known("genres", GENRE_PLACEHOLDER)).select(
        F.array_distinct(split_trimmed("genres")).alias("tokens"),
        F.coalesce(is_public_movie(), F.lit(False)).alias("is_movie"),
    )
    counted = rows.select(F.explode("tokens").alias("token"), "is_movie").groupBy("token").agg(
        F.count(F.lit(1)).alias("titles"), F.count(F.when(F.col("is_movie"), 1)).alias("movies")
    )
    menu = F.array(*[F.lit(g) for g in MENU_GENRES])
    return counted.select(
        "token",
        "titles",
        "movies",
        F.col("token").isin(MENU_GENRES).alias("in_menu"),
        F.filter(menu, lambda g: F.lower(F.col("token")).contains(F.lower(g))).alias("menu_matches"),
    )


def orphan_akas(akas: DataFrame, titles: DataFrame) -> DataFrame:
    """Alternate-title ids with no production title: rows and distinct regions."""
    ids = titles.where(F.col("tconst").isNotNull()).select(F.col("tconst").alias("titleId"))
    # Aggregated first: a title with a large share of all rows is one row in the join.
    per_title = akas.where(F.col("titleId").isNotNull()).groupBy("titleId").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("region").alias("regions")
    )
    return per_title.join(ids, "titleId", "left_anti")


def duplicate_aka_keys(akas: DataFrame) -> DataFrame:
    """Keys held by two or more rows: copies, and distinct row versions among them."""
    cols = akas.columns
    return (
        akas.where(key_present(AKAS_KEY))
        .groupBy(*AKAS_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*cols)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def null_key_rows(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """Per table: rows, rows with a NULL key part, distinct rows among those."""

    def one(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        missing = ~key_present(keys)
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(missing, 1)).alias("null_keys"),
            F.count_distinct(F.when(missing, F.struct(*df.columns))).alias("distinct_null_rows"),
        ).select(F.lit(name).alias("table_name"), "rows", "null_keys", "distinct_null_rows")

    return one(titles, "title_basics", TITLE_KEY).unionByName(one(akas, "title_akas", AKAS_KEY))


def lookalike_titles(titles: DataFrame) -> DataFrame:
    """View groups that merge two or more distinct title ids."""
    movies = movie_rows(titles).where(F.col("tconst").isNotNull())
    return (
        movies.groupBy(*VIEW_KEY)
        .agg(F.array_sort(F.collect_set("tconst")).alias("tconsts"))
        .select(*VIEW_KEY, F.size("tconsts").cast("long").alias("ids"), "tconsts")
        .where(F.col("ids") >= 2)
    )


def title_text_issues(titles: DataFrame, long_chars: int = 200) -> DataFrame:
    """Titles whose text trips searches or displays, per issue kind (all eight present)."""
    t = F.col("primaryTitle")
    kinds = [
        ("null", t.isNull()),
        ("empty", t == ""),
        ("padded", t.startswith(" ") | t.endswith(" ")),
        ("quote", t.contains('"')),
        ("wildcard", t.contains("%") | t.contains("_")),
        ("backslash", t.contains("\\")),
        ("non_ascii", t.rlike("[^\\x00-\\x7F]")),
        ("long", F.char_length(t) > long_chars),
    ]
    counted = titles.agg(*[F.count(F.when(c, 1)).alias(n) for n, c in kinds])
    return counted.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("issue"), F.col(n).alias("titles")) for n, _ in kinds])).alias("r")
    ).select("r.*")


def runtime_outliers(view: DataFrame, hi: int = 300) -> DataFrame:
    """View rows with runtime at most 0 ('zero') or above hi ('long')."""
    r = F.col("runtime_mins")
    return view.where(r.isNotNull() & ((r <= 0) | (r > hi))).select(
        *VIEW_KEY, F.when(r <= 0, F.lit("zero")).otherwise(F.lit("long")).alias("kind")
    )


def akas_per_title_stats(akas: DataFrame) -> DataFrame:
    """How many title ids have each number of alternate-title rows."""
    per_title = akas.where(F.col("titleId").isNotNull()).groupBy("titleId").agg(F.count(F.lit(1)).alias("akas"))
    return per_title.groupBy("akas").agg(F.count(F.lit(1)).alias("titles")).select(
        "akas", "titles", (F.col("akas") * F.col("titles")).alias("rows")
    )


def kpi_by_menu_genre(view: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Headline figures for each menu genre chosen alone, and for no genre, in one pass.

    Each view row is tagged with the menu genres its genres contain plus NULL (no genre
    term), then one grouped aggregation yields all eleven rows; genres with no rows still
    appear with 0, NULL, NULL.
    """
    lo, hi = years
    rows = view.where(F.col("release_year").between(lo, hi))
    menu = F.array(*[F.lit(g) for g in MENU_GENRES])
    tags = F.concat(
        F.filter(menu, lambda g: F.lower(F.col("genres")).contains(F.lower(g))),
        F.array(F.lit(None).cast("string")),
    )
    counted = rows.select(F.explode(tags).alias("genre"), "runtime_mins", "release_year").groupBy("genre").agg(
        F.count(F.lit(1)).alias("total"),
        round_half_away(F.avg("runtime_mins")).alias("avg_runtime"),
        F.max("release_year").alias("newest"),
    )
    spark = view.sparkSession
    all_genres = spark.createDataFrame([(g,) for g in MENU_GENRES] + [(None,)], "genre string")
    joined = all_genres.join(counted, all_genres["genre"].eqNullSafe(counted["genre"]), "left")
    return joined.select(
        all_genres["genre"],
        F.coalesce(counted["total"], F.lit(0)).cast("long").alias("total"),
        counted["avg_runtime"],
        counted["newest"],
    )



def lookalike_clusters(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """Titles linked, directly or through others, by an equal alternate title in a region.

    A title's link keys are (lower-cased alternate title, region) of its akas rows; only
    titles present in `titles` take part.  One row per title in a cluster of two or
    more: tconst, cluster_id (least tconst of the cluster) and size.
    """
    nodes = titles.where(F.col("tconst").isNotNull()).select("tconst").distinct()
    links = akas.where(
        F.col("titleId").isNotNull() & F.col("title").isNotNull() & F.col("region").isNotNull()
    ).select(
        F.col("titleId").alias("node"),
        F.struct(F.lower("title").alias("t"), F.col("region").alias("r")).alias("key"),
    )
    edges = spread_join(links.distinct(), nodes.withColumnRenamed("tconst", "node"), ["node"])
    comps = connected_components(edges, "node", "key")
    return comps.where(F.col("size") >= 2).select(
        F.col("node").alias("tconst"), F.col("component").alias("cluster_id"), "size"
    )


# Reference SQL (DuckDB dialect) over the tables registered under their names, stating what
# the default-parameter reports above return; tests compare the DataFrames with them.

_MENU_LIST = "['Action', 'Adventure', 'Animation', 'Comedy', 'Documentary', 'Drama', 'Horror', 'Romance', 'Sci-Fi', 'Thriller']"

KPI_BY_MENU_GENRE_SQL = _CLEAN_MOVIES_CTE + f"""
, choices AS (SELECT unnest({_MENU_LIST}) AS genre UNION ALL SELECT NULL)
SELECT c.genre, CAST(count(p.title IS NOT NULL OR p.release_year IS NOT NULL OR NULL) AS BIGINT) AS total,
       CAST(round(avg(p.runtime_mins)) AS BIGINT) AS avg_runtime, max(p.release_year) AS newest
FROM choices c LEFT JOIN passing p
  ON c.genre IS NULL OR contains(lower(p.genres), lower(c.genre))
GROUP BY c.genre
"""

GENRE_YEAR_MATRIX_SQL = _CLEAN_MOVIES_CTE + """
SELECT release_year, trim(g, ' ') AS genre, CAST(count(*) AS BIGINT) AS total_movies
FROM clean_movies, unnest(string_split(genres, ',')) AS t(g)
WHERE release_year IS NOT NULL AND genres IS NOT NULL AND genres <> '\\N'
GROUP BY 1, 2
"""

REGION_YEAR_MATRIX_SQL = _CLEAN_MOVIES_CTE + """
, numbered AS (SELECT *, row_number() OVER () AS rid FROM clean_movies
               WHERE release_year IS NOT NULL AND available_regions IS NOT NULL
                 AND available_regions <> 'Unknown')
, pieces AS (SELECT DISTINCT rid, release_year, trim(r, ' ') AS region_code
             FROM numbered, unnest(string_split(available_regions, ',')) AS t(r))
SELECT release_year, region_code, CAST(count(*) AS BIGINT) AS total_movies FROM pieces GROUP BY 1, 2
"""

GENRE_PAIRS_SQL = _CLEAN_MOVIES_CTE + """
, numbered AS (SELECT *, row_number() OVER () AS rid FROM passing
               WHERE genres IS NOT NULL AND genres <> '\\N')
, pieces AS (SELECT DISTINCT rid, trim(g, ' ') AS genre
             FROM numbered, unnest(string_split(genres, ',')) AS t(g))
SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(count(*) AS BIGINT) AS total_movies
FROM pieces a JOIN pieces b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY 1, 2
"""

RUNTIME_BY_GENRE_SQL = _CLEAN_MOVIES_CTE + """
SELECT trim(g, ' ') AS genre, CAST(count(*) AS BIGINT) AS movies, avg(runtime_mins) AS avg_runtime,
       min(runtime_mins) AS min_runtime, max(runtime_mins) AS max_runtime
FROM passing, unnest(string_split(genres, ',')) AS t(g)
WHERE runtime_mins IS NOT NULL AND genres IS NOT NULL AND genres <> '\\N'
GROUP BY 1
"""

TITLES_PER_REGION_SQL = """
WITH kinds AS (
  SELECT tconst, bool_or(coalesce(titleType = 'movie' AND NOT isAdult, false)) AS is_movie
  FROM title_basics WHERE tconst IS NOT NULL GROUP BY tconst
), pairs AS (
  SELECT DISTINCT region, titleId FROM title_akas WHERE region IS NOT NULL AND titleId IS NOT NULL
)
SELECT p.region, CAST(count(*) AS BIGINT) AS titles, CAST(count(*) FILTER (WHERE k.is_movie) AS BIGINT) AS movies
FROM pairs p JOIN kinds k ON p.titleId = k.tconst
GROUP BY p.region
"""

YEAR_ANOMALIES_SQL = """
WITH flags AS (
  SELECT coalesce(titleType = 'movie' AND NOT isAdult, false) AS movie,
         startYear IS NULL AS null_start,
         coalesce(startYear < 1890, false) AS before_1890,
         coalesce(startYear > 2026, false) AS after_2026,
         coalesce(endYear < startYear, false) AS end_before_start
  FROM title_basics
), issues AS (
  SELECT 'null_start' AS issue, null_start AS hit, movie FROM flags
  UNION ALL SELECT 'before_1890', before_1890, movie FROM flags
  UNION ALL SELECT 'after_2026', after_2026, movie FROM flags
  UNION ALL SELECT 'end_before_start', end_before_start, movie FROM flags
)
SELECT issue, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS titles,
       CAST(count(*) FILTER (WHERE hit AND movie) AS BIGINT) AS movies
FROM issues GROUP BY issue
"""

GENRE_VOCABULARY_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER () AS rid FROM title_basics WHERE genres IS NOT NULL AND genres <> '\\N'
), tokens AS (
  SELECT DISTINCT rid, trim(g, ' ') AS token, coalesce(titleType = 'movie' AND NOT isAdult, false) AS movie
  FROM numbered, unnest(string_split(genres, ',')) AS t(g)
)
SELECT token, CAST(count(*) AS BIGINT) AS titles, CAST(count(*) FILTER (WHERE movie) AS BIGINT) AS movies,
       list_contains({_MENU_LIST}, token) AS in_menu,
       list_filter({_MENU_LIST}, lambda m: contains(lower(token), lower(m))) AS menu_matches
FROM tokens GROUP BY token
"""

ORPHAN_AKAS_SQL = """
SELECT titleId, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT region) AS BIGINT) AS regions
FROM title_akas
WHERE titleId IS NOT NULL AND titleId NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
GROUP BY titleId
"""

DUPLICATE_AKA_KEYS_SQL = """
SELECT titleId, ordering, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (titleId, ordering, title, region, language, types, attributes, isOriginalTitle)) AS BIGINT) AS versions
FROM title_akas WHERE titleId IS NOT NULL AND ordering IS NOT NULL
GROUP BY titleId, ordering HAVING count(*) > 1
"""

NULL_KEY_ROWS_SQL = """
SELECT 'title_basics' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tconst IS NULL) AS BIGINT) AS null_keys,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM title_basics WHERE tconst IS NULL)) AS distinct_null_rows
FROM title_basics
UNION ALL
SELECT 'title_akas', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE titleId IS NULL OR ordering IS NULL) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM title_akas WHERE titleId IS NULL OR ordering IS NULL))
FROM title_akas
"""

LOOKALIKE_TITLES_SQL = """
SELECT primaryTitle AS title, startYear AS release_year, runtimeMinutes AS runtime_mins, genres,
       CAST(count(DISTINCT tconst) AS BIGINT) AS ids, list_sort(list(DISTINCT tconst)) AS tconsts
FROM title_basics
WHERE titleType = 'movie' AND NOT isAdult AND tconst IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT tconst) >= 2
"""

TITLE_TEXT_ISSUES_SQL = """
WITH t AS (SELECT primaryTitle AS p FROM title_basics)
SELECT 'null' AS issue, CAST(count(*) FILTER (WHERE p IS NULL) AS BIGINT) AS titles FROM t
UNION ALL SELECT 'empty', CAST(count(*) FILTER (WHERE p = '') AS BIGINT) FROM t
UNION ALL SELECT 'padded', CAST(count(*) FILTER (WHERE starts_with(p, ' ') OR ends_with(p, ' ')) AS BIGINT) FROM t
UNION ALL SELECT 'quote', CAST(count(*) FILTER (WHERE contains(p, '"')) AS BIGINT) FROM t
UNION ALL SELECT 'wildcard', CAST(count(*) FILTER (WHERE contains(p, '%') OR contains(p, '_')) AS BIGINT) FROM t
UNION ALL SELECT 'backslash', CAST(count(*) FILTER (WHERE contains(p, '\\')) AS BIGINT) FROM t
UNION ALL SELECT 'non_ascii', CAST(count(*) FILTER (WHERE regexp_matches(p, '[^\\x00-\\x7F]')) AS BIGINT) FROM t
UNION ALL SELECT 'long', CAST(count(*) FILTER (WHERE length(p) > 200) AS BIGINT) FROM t
"""

RUNTIME_OUTLIERS_SQL = _CLEAN_MOVIES_CTE + """
SELECT title, release_year, runtime_mins, genres, CASE WHEN runtime_mins <= 0 THEN 'zero' ELSE 'long' END AS kind
FROM clean_movies WHERE runtime_mins IS NOT NULL AND (runtime_mins <= 0 OR runtime_mins > 300)
"""

AKAS_PER_TITLE_STATS_SQL = """
WITH per_title AS (SELECT titleId, count(*) AS akas FROM title_akas WHERE titleId IS NOT NULL GROUP BY titleId)
SELECT CAST(akas AS BIGINT) AS akas, CAST(count(*) AS BIGINT) AS titles, CAST(akas * count(*) AS BIGINT) AS rows
FROM per_title GROUP BY akas
"""
