"""The clean movie view and the dashboard's panels over it.

Every function returns a lazy DataFrame.  Filters on the view's grain columns reach the
titles scan through the join and the aggregate, and panels that never read regions let
Catalyst drop the join with the alternate titles altogether.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.numbers import bucket, round_half_away
from cinelake.functions.text import contains_pattern, split_trimmed
from cinelake.operators.filters import MovieFilter, is_known, is_public_movie, runtime_in_range
from cinelake.operators.lists import distinct_list, explode_list
from cinelake.schemas import GENRE_PLACEHOLDER, REGION_PLACEHOLDER, VIEW_COLUMNS, VIEW_KEY


def movie_rows(titles: DataFrame) -> DataFrame:
    """Non-adult movies, renamed to the view's columns, with their id kept."""
    return titles.where(is_public_movie()).select(
        "tconst",
        F.col("primaryTitle").alias("title"),
        F.col("startYear").alias("release_year"),
        F.col("runtimeMinutes").alias("runtime_mins"),
        F.col("genres"),
    )


def title_regions(akas: DataFrame) -> DataFrame:
    """Distinct (titleId, region) pairs with both non-null.

    Aggregating per title first collapses a title with a huge number of alternate titles
    map-side (a set holds at most one entry per region), so the join below sees no skew;
    the result stays hash-partitioned by titleId, which the join reuses.
    """
    per_title = (
        akas.where(F.col("titleId").isNotNull() & F.col("region").isNotNull())
        .groupBy("titleId")
        .agg(F.collect_set("region").alias("regions"))
    )
    return per_title.select("titleId", F.explode("regions").alias("region"))


def clean_movies(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """The clean view: one row per distinct (title, year, runtime, genres) of movies.

    available_regions lists the distinct regions of all ids in the group, sorted and joined
    with ', ', or NULL when there are none.  Akas matching no movie are ignored.
    """
    movies = movie_rows(titles)
    regions = title_regions(akas)
    joined = movies.join(regions, movies["tconst"] == regions["titleId"], "left")
    return joined.groupBy(*VIEW_KEY).agg(distinct_list("region").alias("available_regions"))


def kpi_summary(view: DataFrame, f: MovieFilter = MovieFilter()) -> DataFrame:
    """One row: passing rows, their rounded mean runtime and their latest year."""
    return f.apply(view).agg(
        F.count(F.lit(1)).alias("total"),
        round_half_away(F.avg("runtime_mins")).alias("avg_runtime"),
        F.max("release_year").alias("newest"),
    )


def release_trend(view: DataFrame, f: MovieFilter = MovieFilter()) -> DataFrame:
    """Passing rows per release year, ascending; years without movies are absent."""
    return (
        f.apply(view)
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("total_movies"))
        .orderBy("release_year")
    )


def runtime_histogram(view: DataFrame, f: MovieFilter = MovieFilter(), width: int = 10,
                      hi: int = 300) -> DataFrame:
    """Passing rows per runtime bin of `width` minutes, runtimes in (0, hi] only."""
    return (
        f.apply(view)
        .where(runtime_in_range("runtime_mins", 0, hi))
        .groupBy(bucket("runtime_mins", width).alias("runtime_bucket"))
        .agg(F.count(F.lit(1)).alias("total_movies"))
        .orderBy("runtime_bucket")
    )


def _top_counts(counts: DataFrame, label: str, k: int) -> DataFrame:
    return counts.orderBy(F.desc("total_movies"), F.asc(label)).limit(k)


def genre_counts(view: DataFrame) -> DataFrame:
    """Rows per genre piece; every piece counts one for its row."""
    listed = view.where(is_known("genres", GENRE_PLACEHOLDER))
    return (
        explode_list(listed.select("genres"), "genres", "genre")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("total_movies"))
    )


def region_counts(view: DataFrame) -> DataFrame:
    """Rows per region code; a region counts once per view row."""
    listed = view.where(is_known("available_regions", REGION_PLACEHOLDER))
    return (
        explode_list(listed.select("available_regions"), "available_regions", "region_code",
                     distinct_per_row=True)
        .groupBy("region_code")
        .agg(F.count(F.lit(1)).alias("total_movies"))
    )


def top_genres(view: DataFrame, f: MovieFilter = MovieFilter(), k: int = 10) -> DataFrame:
    """The k genres listed by the most passing rows, ties by genre."""
    return _top_counts(genre_counts(f.apply(view)), "genre", k)


def top_regions(view: DataFrame, f: MovieFilter = MovieFilter(), k: int = 10) -> DataFrame:
    """The k regions with alternate titles for the most passing rows, ties by code."""
    return _top_counts(region_counts(f.apply(view)), "region_code", k)


def _newest_first(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(
        F.desc_nulls_last("release_year"),
        F.asc_nulls_last("title"),
        F.asc_nulls_last("runtime_mins"),
        F.asc_nulls_last("genres"),
    ).limit(n)


def browse_titles(view: DataFrame, f: MovieFilter = MovieFilter(), n: int = 100) -> DataFrame:
    """The n newest passing view rows; the four grain columns make the order total."""
    return _newest_first(f.apply(view), n).select(*VIEW_COLUMNS)


def search_titles(view: DataFrame, f: MovieFilter = MovieFilter(), term: str | None = "meridian",
                  n: int = 100) -> DataFrame:
    """The n newest passing rows whose title matches '%term%' ignoring case.

    An empty or missing term falls through to browse_titles.
    """
    if not term:
        return browse_titles(view, f, n)
    hits = f.apply(view).where(contains_pattern("title", term))
    return _newest_first(hits, n).select(*VIEW_COLUMNS)


def _facts(view: DataFrame, width: int = 10, hi: int = 300) -> DataFrame:
    """Every passing view row as its facts for the chart panels: (panel, label, key).

    One row gives one 'kpi' fact, one 'trend' fact, a 'runtime' fact when its runtime is
    in (0, hi], one 'genres' fact per genre piece and one 'regions' fact per distinct
    region, with the guards of the panel queries.  key orders trend and runtime labels.
    """
    def fact(panel, label, key):
        return F.struct(F.lit(panel).alias("panel"), label.cast("string").alias("label"),
                        key.cast("long").alias("key"))

    year = F.col("release_year")
    bin_ = bucket("runtime_mins", width)
    genres = F.when(is_known("genres", GENRE_PLACEHOLDER), split_trimmed("genres")).otherwise(
        F.array().cast("array<string>"))
    regions = F.when(is_known("available_regions", REGION_PLACEHOLDER),
                     F.array_distinct(split_trimmed("available_regions"))).otherwise(F.array().cast("array<string>"))
    none = F.lit(None).cast("long")
    facts = F.concat(
        F.array(fact("kpi", F.lit(None), none), fact("trend", year, year)),
        F.when(runtime_in_range("runtime_mins", 0, hi), F.array(fact("runtime", bin_, bin_))).otherwise(
            F.array().cast("array<struct<panel:string,label:string,key:bigint>>")),
        F.transform(genres, lambda g: fact("genres", g, none)),
        F.transform(regions, lambda r: fact("regions", r, none)),
    )
    return view.select(F.explode(facts).alias("f"), "runtime_mins", "release_year").select(
        "f.panel", "f.label", "f.key", "runtime_mins", "release_year")


def dashboard_page(view: DataFrame, f: MovieFilter = MovieFilter(), term: str | None = None,
                   k: int = 10, n: int = 100) -> DataFrame:
    """All six panels of one page run for one filter, as (panel, label, value, position).

    The five chart panels come from one pass over the filtered view: each row is turned
    into its panel facts, which one aggregation counts (combining map-side); positions
    are numbered by a window per panel, whose size is bounded by the panel's label
    count.  The title table is the newest-n query, which needs no regions.
    """
    passing = f.apply(view)
    counted = _facts(passing).groupBy("panel", "label", "key").agg(
        F.count(F.lit(1)).alias("total_movies"),
        F.sum("runtime_mins").alias("rt_sum"),
        F.count("runtime_mins").alias("rt_n"),
        F.max("release_year").alias("newest"),
    )
    kpi = counted.where(F.col("panel") == "kpi").agg(
        F.coalesce(F.sum("total_movies"), F.lit(0)).alias("total"),
        F.sum("rt_sum").alias("rt_sum"),
        F.sum("rt_n").alias("rt_n"),
        F.max("newest").alias("newest"),
    )
    avg = F.when(F.col("rt_n") > 0, round_half_away(F.col("rt_sum") / F.col("rt_n")))
    kpi_rows = kpi.select(F.explode(F.array(
        F.struct(F.lit("total").alias("label"), F.col("total").cast("long").alias("value"), F.lit(1).alias("position")),
        F.struct(F.lit("avg_runtime").alias("label"), avg.cast("long").alias("value"), F.lit(2).alias("position")),
        F.struct(F.lit("newest").alias("label"), F.col("newest").cast("long").alias("value"), F.lit(3).alias("position")),
    )).alias("r")).select(F.lit("kpi").alias("panel"), "r.label", "r.value", F.col("r.position").cast("int").alias("position"))

    ranked_panel = F.col("panel").isin("genres", "regions")
    order = F.when(ranked_panel, F.col("total_movies")).otherwise(-F.col("key"))
    w = Window.partitionBy("panel").orderBy(F.desc(order), F.asc("label"))
    charts = counted.where(F.col("panel") != "kpi").select(
        "panel", "label", F.col("total_movies").cast("long").alias("value"),
        F.row_number().over(w).cast("int").alias("position"),
    ).where(~ranked_panel | (F.col("position") <= k))

    titles = search_titles(view, f, term, n) if term else browse_titles(view, f, n)
    title_order = Window.orderBy(
        F.desc_nulls_last("release_year"), F.asc_nulls_last("title"),
        F.asc_nulls_last("runtime_mins"), F.asc_nulls_last("genres"),
    )
    # The title panel holds at most n rows, so numbering it in one window is cheap.
    title_rows = titles.select(
        F.lit("titles").alias("panel"), F.col("title").alias("label"),
        F.col("release_year").cast("long").alias("value"),
        F.row_number().over(title_order).cast("int").alias("position"),
    )
    return kpi_rows.unionByName(charts).unionByName(title_rows)


# Reference SQL (DuckDB dialect) over the tables registered under their names, stating what
# the default-parameter queries above return; tests compare the DataFrames with them.
_CLEAN_MOVIES_CTE = """
WITH movies AS (
  SELECT * FROM title_basics WHERE titleType = 'movie' AND NOT isAdult
), regions AS (
  SELECT DISTINCT titleId, region FROM title_akas WHERE titleId IS NOT NULL AND region IS NOT NULL
), clean_movies AS (
  SELECT m.primaryTitle AS title, m.startYear AS release_year, m.runtimeMinutes AS runtime_mins,
         m.genres AS genres,
         string_agg(DISTINCT r.region, ', ' ORDER BY r.region) AS available_regions
  FROM movies m LEFT JOIN regions r ON m.tconst = r.titleId
  GROUP BY 1, 2, 3, 4
), passing AS (
  SELECT * FROM clean_movies WHERE release_year BETWEEN 1990 AND 2026
)
"""

CLEAN_MOVIES_SQL = _CLEAN_MOVIES_CTE + "SELECT * FROM clean_movies"

KPI_SUMMARY_SQL = _CLEAN_MOVIES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(round(avg(runtime_mins)) AS BIGINT) AS avg_runtime,
       max(release_year) AS newest
FROM passing
"""

RELEASE_TREND_SQL = _CLEAN_MOVIES_CTE + """
SELECT release_year, CAST(count(*) AS BIGINT) AS total_movies FROM passing GROUP BY 1 ORDER BY 1
"""

RUNTIME_HISTOGRAM_SQL = _CLEAN_MOVIES_CTE + """
SELECT CAST(floor(runtime_mins / 10) * 10 AS BIGINT) AS runtime_bucket,
       CAST(count(*) AS BIGINT) AS total_movies
FROM passing WHERE runtime_mins > 0 AND runtime_mins <= 300 GROUP BY 1 ORDER BY 1
"""

TOP_GENRES_SQL = _CLEAN_MOVIES_CTE + """
SELECT trim(g, ' ') AS genre, CAST(count(*) AS BIGINT) AS total_movies
FROM passing, unnest(string_split(genres, ',')) AS t(g)
WHERE genres IS NOT NULL AND genres <> '\\N'
GROUP BY 1 ORDER BY total_movies DESC, genre LIMIT 10
"""

TOP_REGIONS_SQL = _CLEAN_MOVIES_CTE + """
, pieces AS (
  SELECT DISTINCT title, release_year, runtime_mins, genres, trim(r, ' ') AS region_code
  FROM passing, unnest(string_split(available_regions, ',')) AS t(r)
  WHERE available_regions IS NOT NULL AND available_regions <> 'Unknown'
)
SELECT region_code, CAST(count(*) AS BIGINT) AS total_movies
FROM pieces GROUP BY 1 ORDER BY total_movies DESC, region_code LIMIT 10
"""

BROWSE_TITLES_SQL = _CLEAN_MOVIES_CTE + """
SELECT * FROM passing
ORDER BY release_year DESC NULLS LAST, title ASC NULLS LAST, runtime_mins ASC NULLS LAST,
         genres ASC NULLS LAST
LIMIT 100
"""

SEARCH_TITLES_SQL = _CLEAN_MOVIES_CTE + """
SELECT * FROM passing WHERE lower(title) LIKE '%meridian%' ESCAPE '\\'
ORDER BY release_year DESC NULLS LAST, title ASC NULLS LAST, runtime_mins ASC NULLS LAST,
         genres ASC NULLS LAST
LIMIT 100
"""
