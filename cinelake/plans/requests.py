"""Analytics over the dashboard's request log.

Per-request figures never pair requests with view rows.  View rows are reduced to cells
(search term, release year, lower-cased genres) with counts and runtime sums; genre terms
and search terms are matched against distinct strings through equi-joins on substrings;
and each request's inclusive year range is answered from prefix sums over years, looked
up at hi and at lo - 1.  Every step is a join, an aggregation or a window over one
genre-term set, whose rows are bounded by the year span.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.numbers import round_half_away
from cinelake.functions.text import like_term, normalise_term
from cinelake.plans.movies import _CLEAN_MOVIES_CTE
from cinelake.sources.scratch import materialize, shuffle_partitions

_US_PER_SECOND = 1_000_000


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (redeliveries are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def floor_time(ts: str, seconds: int) -> Column:
    """A timestamp floored to a whole multiple of `seconds` since the epoch (UTC)."""
    us = F.unix_micros(F.col(ts))
    step = F.lit(seconds * _US_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_day(ts: str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400 * _US_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)


def delay_seconds(late: str, early: str) -> Column:
    return F.floor((F.unix_micros(F.col(late)) - F.unix_micros(F.col(early))) / F.lit(_US_PER_SECOND)).cast("long")


def has_search(term: str = "search_term") -> Column:
    return F.col(term).isNotNull() & (F.col(term) != "")


# ---------------------------------------------------------------------------------------
# Simple reports


def distinct_filters(requests: DataFrame) -> DataFrame:
    """Distinct page queries with requests, sessions, first and last request time."""
    return unique_requests(requests).groupBy("min_year", "max_year", "genres", "search_term").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def popular_search_terms(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested normalised search terms, ties by term."""
    terms = unique_requests(requests).select(normalise_term("search_term").alias("term"), "session_id")
    return (
        terms.where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("session_id").alias("sessions"))
        .orderBy(F.desc("requests"), F.asc("term"))
        .limit(k)
    )


def search_term_counts(requests: DataFrame, support: float = 0.001) -> DataFrame:
    """Search terms requested by at least `support` of the requests that searched.

    Counts come from one grouped aggregation with map-side combining, so a hot term
    costs one partial row per partition; they are exact, which meets any error bound.
    """
    terms = unique_requests(requests).select(normalise_term("search_term").alias("term")).where(
        F.col("term").isNotNull()
    )
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("approx_requests"))
    total = terms.agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    # `total` is a single row, so the join on a constant is a broadcast of one row.
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("approx_requests") >= F.col("n") * F.lit(support))
        .select("term", "approx_requests")
    )


def session_activity(requests: DataFrame) -> DataFrame:
    """Per session: requests, first and last time, distinct filters tried, searches."""
    return unique_requests(requests).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count_distinct(F.struct("min_year", "max_year", "genres", "search_term")).alias("distinct_filters"),
        F.count(F.when(has_search(), 1)).alias("searches"),
    )


def request_lateness(requests: DataFrame, limit_seconds: int = 600) -> DataFrame:
    """Per UTC hour of request time: requests, those later than the limit, worst delay."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return unique_requests(requests).groupBy(floor_time("requested_at", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(delay_us > F.lit(limit_seconds * _US_PER_SECOND), 1)).alias("late_10m"),
        F.max(delay_seconds("received_at", "requested_at")).alias("max_delay_seconds"),
    )


def approx_daily_sessions(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact distinct requests and a HyperLogLog++ estimate of sessions."""
    return requests.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count_distinct("request_id").alias("requests"),
        F.approx_count_distinct("session_id", rsd).cast("long").alias("approx_sessions"),
    )
# ---------------------------------------------------------------------------------------
# Per-request headline figures


def _substrings(text: str, lengths: list[int], alias: str) -> Column:
    """All substrings of `text` whose length is in `lengths` (one row per position)."""
    parts = []
    for n in sorted(set(lengths)):
        if n <= 0:
            parts.append(F.array(F.lit("")))
            continue
        positions = F.sequence(F.lit(1), F.greatest(F.char_length(F.col(text)) - F.lit(n - 1), F.lit(0)))
        starts = F.filter(positions, lambda p: p > 0)
        parts.append(F.transform(starts, lambda p: F.substring(F.col(text), p, n)))
    return F.explode(F.array_distinct(F.flatten(F.array(*parts)))).alias(alias)


def genre_term_matches(genre_strings: DataFrame, terms: DataFrame) -> DataFrame:
    """(g, term) for every distinct lower-cased genres string g containing the term.

    An exact equi-join: each string is cut into its substrings of the lengths the terms
    have (a short list, collected once), which are joined to the terms.
    """
    lengths = [r[0] for r in terms.select(F.char_length("term")).distinct().collect()]
    if not lengths:
        return genre_strings.sparkSession.createDataFrame([], "g string, term string")
    spread = genre_strings.repartition(shuffle_partitions(genre_strings.sparkSession))
    pieces = spread.select("g", _substrings("g", lengths, "term")).distinct()
    return pieces.join(terms, "term").select("g", "term")


def _range_figures(cells: DataFrame, filters: DataFrame, keys: list[str]) -> DataFrame:
    """Figures per (keys, lo, hi) from per-year cells (keys, release_year, n, rt_sum, rt_n).

    Prefix sums over years are read at hi and at lo - 1 (one join of both ends to the
    running sums, computed once); the newest year is the running maximum of years that
    have rows, valid when it is at least lo.
    """
    data = cells.select(
        *keys, F.col("release_year").alias("y"), F.lit(0).alias("kind"), "n", "rt_sum", "rt_n",
        F.col("release_year").alias("year_seen"),
    )
    # A range that ends before it begins holds no year.
    bounds = filters.where("lo <= hi").select(*keys, "lo", "hi")
    points = (
        bounds.select(*keys, (F.col("lo") - 1).cast("long").alias("y"))
        .unionByName(bounds.select(*keys, F.col("hi").cast("long").alias("y")))
        .distinct()
        .select(*keys, "y", F.lit(1).alias("kind"), F.lit(0).cast("long").alias("n"),
                F.lit(0).cast("long").alias("rt_sum"), F.lit(0).cast("long").alias("rt_n"),
                F.lit(None).cast("long").alias("year_seen"))
    )
    w = Window.partitionBy(*keys).orderBy("y", "kind").rowsBetween(Window.unboundedPreceding, 0)
    running = data.unionByName(points).select(
        *keys, "y", "kind",
        F.sum("n").over(w).alias("c_n"),
        F.sum("rt_sum").over(w).alias("c_sum"),
        F.sum("rt_n").over(w).alias("c_rt"),
        F.max("year_seen").over(w).alias("c_newest"),
    ).where(F.col("kind") == 1).drop("kind")
    ends = bounds.distinct().select(
        *keys, "lo", "hi",
        F.explode(F.array(
            F.struct(F.lit(True).alias("upper"), F.col("hi").cast("long").alias("y")),
            F.struct(F.lit(False).alias("upper"), (F.col("lo") - 1).cast("long").alias("y")),
        )).alias("e"),
    ).select(*keys, "lo", "hi", "e.upper", "e.y")

    def at(upper: bool, name: str) -> Column:
        return F.max(F.when(F.col("upper") == F.lit(upper), F.col(name)))

    joined = ends.join(running, [*keys, "y"]).groupBy(*keys, "lo", "hi").agg(
        at(True, "c_n").alias("hn"), at(True, "c_sum").alias("hs"), at(True, "c_rt").alias("hr"),
        at(True, "c_newest").alias("c_newest"),
        at(False, "c_n").alias("ln"), at(False, "c_sum").alias("ls"), at(False, "c_rt").alias("lr"),
        F.count(F.lit(1)).alias("ends_found"),
    ).where(F.col("ends_found") == 2)
    total = F.coalesce(F.col("hn"), F.lit(0)) - F.coalesce(F.col("ln"), F.lit(0))
    rt_n = F.coalesce(F.col("hr"), F.lit(0)) - F.coalesce(F.col("lr"), F.lit(0))
    rt_sum = F.coalesce(F.col("hs"), F.lit(0)) - F.coalesce(F.col("ls"), F.lit(0))
    return joined.select(
        *keys, "lo", "hi",
        total.cast("long").alias("total"),
        F.when(rt_n > 0, round_half_away(rt_sum / rt_n)).alias("avg_runtime"),
        F.when((total > 0) & (F.col("c_newest") >= F.col("lo")), F.col("c_newest")).alias("newest"),
        total.cast("long").alias("matches"),
    )


def _term_sets(requests: DataFrame) -> DataFrame:
    """Requests with their genre terms as a sorted set of lower-cased strings."""
    return requests.select(
        "*",
        F.array_sort(F.array_distinct(F.transform("genres", lambda g: F.lower(g)))).alias("terms"),
        F.col("min_year").cast("long").alias("lo"),
        F.col("max_year").cast("long").alias("hi"),
    )


def genre_set_matches(strings: DataFrame, term_sets: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, terms, g) for every string g of a key that contains one of the key's terms.

    strings: distinct (keys, g).  term_sets: distinct (keys, terms).  A set only meets the
    strings of its own key, never all strings that some other key has.
    """
    if keys:
        holds = F.exists("terms", lambda term: F.col("g").contains(term))
        return term_sets.join(strings, keys).where(holds).select(*keys, "terms", "g")
    unnested = term_sets.select("terms", F.explode("terms").alias("gterm"))
    matches = genre_term_matches(strings, unnested.select(F.col("gterm").alias("term")).distinct())
    return unnested.join(matches.withColumnRenamed("term", "gterm"), "gterm").select("terms", "g").distinct()


def _cells_by_terms(rows: DataFrame, term_sets: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, terms, release_year): rows passing the genre condition of each term set.

    rows: (keys, release_year, g, n, rt_sum, rt_n) with g the lower-cased genres.
    term_sets: distinct (keys, terms).  An empty set passes every row (NULL genres too);
    otherwise a row passes when g contains at least one term.
    """
    no_terms = term_sets.where(F.size("terms") == 0)
    with_terms = term_sets.where(F.size("terms") > 0)
    if keys:
        all_rows = rows.join(no_terms, keys)
    else:
        all_rows = rows.withColumn("terms", F.array().cast("array<string>")).join(
            no_terms.select("terms").distinct(), "terms", "left_semi"
        )
    strings = rows.where(F.col("g").isNotNull()).select(*keys, "g").distinct()
    set_strings = genre_set_matches(strings, with_terms, keys)
    if keys:
        # Spread by both first: few sets and strings can stand for very many rows.
        set_strings = set_strings.repartition(shuffle_partitions(rows.sparkSession), *keys, "g")
        rows = rows.hint("shuffle_merge")
    matched_rows = set_strings.join(rows, [*keys, "g"])
    both = all_rows.select(*keys, "terms", "release_year", "n", "rt_sum", "rt_n").unionByName(
        matched_rows.select(*keys, "terms", "release_year", "n", "rt_sum", "rt_n")
    )
    return both.groupBy(*keys, "terms", "release_year").agg(
        F.sum("n").alias("n"), F.sum("rt_sum").alias("rt_sum"), F.sum("rt_n").alias("rt_n")
    )


def _view_cells(view: DataFrame, keys: list[str]) -> DataFrame:
    return (
        view.where(F.col("release_year").isNotNull())
        .groupBy(*keys, "release_year", F.lower("genres").alias("g"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("runtime_mins").alias("rt_sum"),
            F.count("runtime_mins").alias("rt_n"),
        )
    )


def view_cells(view: DataFrame) -> DataFrame:
    """The view reduced to what per-request figures need, written once.

    One row per (release_year, lower-cased genres) with rows, runtime sum and runtime
    count: bounded by years times distinct genre lists, however large the view.  Every
    later join reads this small stored table instead of rebuilding the view.
    """
    return materialize(_view_cells(view, []), "view-cells")


def request_kpis_from_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Per-request headline figures from stored view cells (see view_cells)."""
    reqs = _term_sets(unique_requests(requests))
    filters = reqs.select("terms", "lo", "hi").distinct()
    by_terms = _cells_by_terms(cells, filters.select("terms").distinct(), [])
    figures = _range_figures(by_terms, filters, ["terms"])
    return reqs.join(figures, ["terms", "lo", "hi"], "left").select(
        "request_id",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        "avg_runtime",
        "newest",
    )


def request_kpis(view: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's total, rounded mean runtime and newest year under its own filter."""
    return request_kpis_from_cells(view_cells(view), requests)


def _title_grams(titles: DataFrame, text: str) -> Column:
    """Distinct substrings of length 1, 2 and 3 of a title, with their length."""
    parts = []
    for n in (1, 2, 3):
        positions = F.filter(
            F.sequence(F.lit(1), F.greatest(F.char_length(F.col(text)) - F.lit(n - 1), F.lit(0))),
            lambda p: p > 0,
        )
        parts.append(F.transform(positions, lambda p: F.struct(F.lit(n).alias("gn"), F.substring(F.col(text), p, n).alias("gram"))))
    return F.explode(F.array_distinct(F.flatten(F.array(*parts)))).alias("gr")


def term_title_matches(titles: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, t) for distinct lower-cased titles t matching '%term%' (wildcards kept).

    Candidates come from an equi-join on one gram (up to 3 characters) of the term's
    longest literal fragment, and are then verified (containment, or LIKE when the term
    has wildcards).  Terms made only of wildcards match every title at least as long as
    their count of '_' characters.
    """
    fragments = F.split(F.col("term"), "[%_]", -1)
    longest = F.aggregate(fragments, F.lit(""), lambda acc, x: F.when(F.char_length(x) > F.char_length(acc), x).otherwise(acc))
    probes = terms.select("term", longest.alias("frag"))
    gram_probe = probes.where(F.char_length("frag") > 0).select(
        "term",
        F.least(F.char_length("frag"), F.lit(3)).alias("gn"),
        F.substring("frag", 1, 3).alias("gram"),
    )
    # The gram index has dozens of rows per title, but its size is judged before the
    # explode: spread titles over the session's shuffle partitions first (an explicit
    # count, which adaptive execution keeps), and join it by shuffling both sides on the
    # gram, never by broadcasting it.  Skewed grams are split by adaptive skew handling.
    spread = titles.repartition(shuffle_partitions(titles.sparkSession))
    index = spread.select("t", _title_grams(spread, "t")).select("t", "gr.gn", "gr.gram")
    candidates = index.hint("shuffle_merge").join(gram_probe, ["gn", "gram"])
    # Without '%' or '_' the pattern is plain containment, which needs no per-row regex.
    wildcard = F.col("term").contains("%") | F.col("term").contains("_")
    verified = F.when(wildcard, F.like(F.col("t"), like_term(F.col("term")))).otherwise(
        F.col("t").contains(F.col("term"))
    )
    hits = candidates.where(verified).select("term", "t")

    wild = probes.where(F.char_length("frag") == 0).select(
        "term", (F.char_length("term") - F.char_length(F.replace("term", F.lit("_"), F.lit("")))).alias("k")
    )
    max_k = wild.agg(F.max("k")).first()[0]
    if max_k is None:
        return hits
    by_len = titles.select("t", F.explode(F.sequence(F.lit(0), F.least(F.char_length("t"), F.lit(int(max_k))))).alias("k"))
    return hits.unionByName(wild.join(by_len, "k").select("term", "t"))


def request_search_hits(view: DataFrame, requests: DataFrame, shown_limit: int = 100) -> DataFrame:
    """For each request with a search: view rows matching its filter and term, and shown.

    The view is reduced once to cells per (lower-cased title, year, lower-cased genres)
    and stored; titles are matched to terms on those cells' distinct titles, and the
    matched cells per (term, year, genres) are stored in turn.
    """
    reqs = _term_sets(unique_requests(requests).where(has_search())).withColumn(
        "term", F.lower("search_term")
    )
    filters = reqs.select("term", "terms", "lo", "hi").distinct()
    terms = filters.select("term").distinct()
    titled = view.where(F.col("title").isNotNull()).withColumn("t", F.lower("title"))
    title_cells = materialize(_view_cells(titled, ["t"]), "title-cells")
    matches = term_title_matches(title_cells.select("t").distinct(), terms)
    # Stored once: the genre and year-range steps read these cells five times, and each
    # read would otherwise rerun the title matching.
    rows = materialize(
        title_cells.join(matches, "t").groupBy("term", "release_year", "g").agg(
            F.sum("n").alias("n"), F.sum("rt_sum").alias("rt_sum"), F.sum("rt_n").alias("rt_n")
        ),
        "term-cells",
    )
    cells = _cells_by_terms(rows, filters.select("term", "terms").distinct(), ["term"])
    figures = _range_figures(cells, filters, ["term", "terms"])
    out = reqs.join(figures, ["term", "terms", "lo", "hi"], "left").select(
        "request_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")
    )
    return out.select("request_id", "matches", F.least("matches", F.lit(shown_limit)).cast("long").alias("shown"))


# Reference SQL (DuckDB dialect) over the tables registered under their names, stating what
# the default-parameter reports above return; tests compare the DataFrames with them.  The
# per-request figures are stated by brute force: every request against every view row.

_UNIQUE = "(SELECT DISTINCT * FROM filter_requests)"

DISTINCT_FILTERS_SQL = f"""
SELECT min_year, max_year, genres, search_term, CAST(count(DISTINCT request_id) AS BIGINT) AS requests,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions, min(requested_at) AS first_at,
       max(requested_at) AS last_at
FROM {_UNIQUE} GROUP BY min_year, max_year, genres, search_term
"""

POPULAR_SEARCH_TERMS_SQL = f"""
WITH t AS (SELECT lower(trim(search_term, ' ')) AS term, request_id, session_id FROM {_UNIQUE}
           WHERE search_term IS NOT NULL)
SELECT term, CAST(count(DISTINCT request_id) AS BIGINT) AS requests,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM t WHERE term <> '' GROUP BY term ORDER BY requests DESC, term LIMIT 20
"""

SESSION_ACTIVITY_SQL = f"""
SELECT session_id, CAST(count(DISTINCT request_id) AS BIGINT) AS requests, min(requested_at) AS first_at,
       max(requested_at) AS last_at,
       CAST(count(DISTINCT (min_year, max_year, genres, search_term)) AS BIGINT) AS distinct_filters,
       CAST(count(*) FILTER (WHERE search_term IS NOT NULL AND search_term <> '') AS BIGINT) AS searches
FROM {_UNIQUE} GROUP BY session_id
"""

REQUEST_LATENESS_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_us(requested_at) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 600000000) AS BIGINT) AS late_10m,
       CAST(max(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM {_UNIQUE} GROUP BY 1
"""

_REQUEST_MATCHES = _CLEAN_MOVIES_CTE + f"""
, reqs AS (SELECT * FROM {_UNIQUE})
, hits AS (
  SELECT r.request_id, r.search_term, v.*
  FROM reqs r LEFT JOIN clean_movies v
    ON v.release_year BETWEEN r.min_year AND r.max_year
   AND (len(r.genres) = 0
        OR len(list_filter(r.genres, lambda g: coalesce(contains(lower(v.genres), lower(g)), false))) > 0)
)
"""

REQUEST_KPIS_SQL = _REQUEST_MATCHES + """
SELECT request_id, CAST(count(release_year) AS BIGINT) AS total,
       CAST(round(avg(runtime_mins)) AS BIGINT) AS avg_runtime, max(release_year) AS newest
FROM hits GROUP BY request_id
"""

REQUEST_SEARCH_HITS_SQL = _REQUEST_MATCHES + """
, counted AS (
  SELECT request_id,
         CAST(count(*) FILTER (WHERE lower(title) LIKE '%' || lower(search_term) || '%') AS BIGINT) AS matches
  FROM hits WHERE search_term IS NOT NULL AND search_term <> ''
  GROUP BY request_id
)
SELECT request_id, matches, least(matches, 100) AS shown FROM counted
"""


def replayed_caches(requests: DataFrame, ttl_seconds: int = 600) -> DataFrame:
    """request_id and panel_hit, table_hit of every request, from a replay of the result caches.

    Two shared caches have entries living `ttl_seconds`: chart panels keyed by (years,
    genres list as given), and the title table keyed by that plus the search term (NULL
    and empty both meaning no search).
    """
    from cinelake.operators.expiry import cache_misses

    # Both caches are replayed in one pass: a request appears once per cache.
    term = F.coalesce("search_term", F.lit(""))
    cached = requests.select(
        "request_id",
        F.unix_micros("requested_at").alias("t"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("cache"), "min_year", "max_year", "genres", F.lit(None).cast("string").alias("term")),
            F.struct(F.lit(1).alias("cache"), "min_year", "max_year", "genres", term.alias("term")),
        )).alias("k"),
    ).select("k", "t", F.struct("request_id", "k.cache").alias("id"))
    hit = lambda cache: F.bool_or((F.col("id.cache") == cache) & ~F.col("miss"))
    misses = cache_misses(cached, ttl_seconds).select("id.request_id", "id", "miss")
    return misses.groupBy("request_id").agg(hit(0).alias("panel_hit"), hit(1).alias("table_hit"))


def cache_hit_rate(requests: DataFrame, ttl_seconds: int = 600) -> DataFrame:
    """Daily hit rates of the dashboard's result caches, see replayed_caches.

    Per UTC day: requests, panel_hits, table_hits and panel_hit_ratio.
    """
    reqs = unique_requests(requests)
    flags = replayed_caches(reqs, ttl_seconds).join(reqs.select("request_id", utc_day("requested_at").alias("day")), "request_id")
    return flags.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("panel_hit").alias("panel_hits"),
        F.count_if("table_hit").alias("table_hits"),
    ).select("day", "requests", "panel_hits", "table_hits",
             (F.col("panel_hits") / F.col("requests")).alias("panel_hit_ratio"))


CHART_PANELS = ["kpi", "trend", "runtime", "genres", "regions"]


def cache_hit_rate_by_panel(requests: DataFrame, ttl_seconds: int = 600) -> DataFrame:
    """Hit rates per panel and popularity of the filter, to decide which filters to precompute.

    A filter is a year range and a genres list as given.  Its popularity is the greatest
    power of ten that its requests reach.  Per panel and popularity: filters, requests,
    hits and hit_ratio.
    """
    reqs = unique_requests(requests)
    flags = replayed_caches(reqs, ttl_seconds).join(reqs.select("request_id", "min_year", "max_year", "genres"), "request_id")
    filters = flags.groupBy("min_year", "max_year", "genres").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("panel_hit").alias("panel_hits"), F.count_if("table_hit").alias("table_hits")
    )
    power = F.rpad(F.lit("1"), F.length(F.col("n").cast("string")), F.lit("0")).cast("long")
    panels = F.array(
        *(F.struct(F.lit(p).alias("panel"), F.col("panel_hits").alias("hits")) for p in CHART_PANELS),
        F.struct(F.lit("titles").alias("panel"), F.col("table_hits").alias("hits")),
    )
    by_panel = filters.select(power.alias("popularity"), "n", F.explode(panels).alias("p"))
    return by_panel.groupBy("p.panel", "popularity").agg(
        F.count(F.lit(1)).alias("filters"), F.sum("n").alias("requests"), F.sum("p.hits").alias("hits")
    ).withColumn("hit_ratio", F.col("hits") / F.col("requests"))
