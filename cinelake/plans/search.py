"""What a title search would find if it also looked at alternate titles.

Every text is cut into its distinct grams, substrings of one to three characters.  A search
term of up to three characters is a gram itself and is answered by the index alone.  Longer
terms look up the rarest gram of their longest literal part and test only texts that hold it.
Terms of wildcards alone only ask for a length, which a count of titles per length answers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import like_term
from cinelake.operators.filters import is_public_movie
from cinelake.plans.requests import has_search, unique_requests
from cinelake.sources.scratch import materialize, shuffle_partitions

GRAM = 3


def _grams(text: Column, sizes: range) -> Column:
    """The distinct substrings of a text with these lengths."""
    of_size = lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(text) - (n - 1), F.lit(1))), lambda at: F.substring(text, at, F.lit(n))
    )
    return F.array_distinct(F.filter(F.concat(*map(of_size, sizes)), lambda g: g != ""))


def search_texts(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """(tconst, t, main): the distinct lower-cased titles of every movie; main marks its own title."""
    movies = titles.where(is_public_movie() & F.col("tconst").isNotNull())
    own = movies.select("tconst", F.lower("primaryTitle").alias("t"), F.lit(True).alias("main"))
    other = akas.select(F.col("titleId").alias("tconst"), F.lower("title").alias("t"), F.lit(False).alias("main"))
    other = other.dropna().distinct().join(movies.select("tconst"), "tconst", "left_semi")
    return own.dropna().distinct().unionByName(other)


def _counted(found: DataFrame) -> DataFrame:
    """(term, title_hits, aka_only_hits) from the texts found (term, tconst, main)."""
    movies = found.groupBy("term", "tconst").agg(F.bool_or("main").alias("main"))
    return movies.groupBy("term").agg(F.count_if("main").alias("title_hits"), F.count_if(~F.col("main")).alias("aka_only_hits"))


def _by_length(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Hits of terms made of wildcards alone: titles of at least as many characters as they have `_`."""
    asked = terms.select("term", F.length(F.replace("term", F.lit("%"), F.lit(""))).alias("k"))
    longest = asked.agg(F.max("k")).first()[0] or 0
    size = lambda main: F.coalesce(F.max(F.when(F.col("main") == main, F.least(F.char_length("t"), F.lit(longest)))), F.lit(-1))
    movies = texts.groupBy("tconst").agg(size(True).alias("own"), size(False).alias("other"))
    lengths = movies.groupBy("own", "other").agg(F.count(F.lit(1)).alias("n"))
    reached = lengths.select("own", "n", F.explode(F.sequence(F.lit(0), F.greatest("own", "other"))).alias("k"))
    own = F.col("k") <= F.col("own")
    hits = reached.groupBy("k").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("title_hits"),
        F.sum(F.when(~own, F.col("n")).otherwise(0)).alias("aka_only_hits"),
    )
    return asked.join(hits, "k").select("term", "title_hits", "aka_only_hits")


def term_hits(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """title_hits and aka_only_hits of every distinct lower-cased term that finds something.

    `texts` is from search_texts.  `%` and `_` in a term are wildcards.
    """
    part = F.array_max(F.transform(F.split("term", "[%_]"), lambda p: F.struct(F.char_length(p).alias("n"), p.alias("p"))))["p"]
    wild = F.col("term").rlike("[%_]")
    terms = terms.select("term", part.alias("part"), wild.alias("wild"))
    short = terms.where(~F.col("wild") & (F.char_length("term") <= GRAM)).select("term", F.col("term").alias("gram"))
    long = terms.where((F.col("part") != "") & (F.col("wild") | (F.char_length("term") > GRAM)))

    # The index has dozens of rows per text, so texts are spread before they are cut.
    spread = texts.repartition(shuffle_partitions(texts.sparkSession))
    index = spread.select("*", F.explode(_grams(F.col("t"), range(1, GRAM + 1))).alias("gram"))
    sized = [F.when(F.char_length("part") >= n, _grams(F.col("part"), range(n, n + 1))) for n in range(GRAM, 0, -1)]
    probes = long.select("term", "wild", F.explode(F.coalesce(*sized)).alias("gram"))
    counts = index.join(probes.select("gram").distinct(), "gram", "left_semi").groupBy("gram").count()
    # A term with a gram that no text holds finds nothing.
    rarest = probes.join(counts, "gram", "left").groupBy("term", "wild").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "gram")).alias("r")
    )
    rarest = materialize(rarest.where("r.n > 0").select("term", "wild", "r.gram"), "search-probes")
    fits = F.when(F.col("wild"), F.like(F.col("t"), like_term(F.col("term")))).otherwise(F.contains("t", "term"))
    answered = index.join(short, "gram").select("term", "tconst", "main")
    tested = index.join(rarest, "gram").where(fits).select("term", "tconst", "main")
    return _counted(answered.unionByName(tested)).unionByName(_by_length(texts, terms.where("part = ''")))


def aka_search_gain(titles: DataFrame, akas: DataFrame, requests: DataFrame) -> DataFrame:
    """For each search term as logged: the movies found, and those that only alternate titles would find.

    Returns search_term, requests (distinct ones), title_hits and aka_only_hits.  Years and
    genres of the requests play no part.  Terms without any hit stay, with zeros.
    """
    logged = unique_requests(requests).where(has_search()).groupBy("search_term").agg(F.count(F.lit(1)).alias("requests"))
    logged = logged.withColumn("term", F.lower("search_term"))
    texts = materialize(search_texts(titles, akas), "search-texts")
    hits = term_hits(texts, logged.select("term").distinct())
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return logged.join(hits, "term", "left").select("search_term", "requests", zero("title_hits"), zero("aka_only_hits"))


# Reference SQL (DuckDB): every term against every title.
AKA_SEARCH_GAIN_SQL = """
WITH terms AS (SELECT search_term, CAST(count(DISTINCT request_id) AS BIGINT) AS requests FROM filter_requests
               WHERE search_term <> '' GROUP BY search_term),
movies AS (SELECT DISTINCT tconst, primaryTitle FROM title_basics
           WHERE titleType = 'movie' AND NOT isAdult AND tconst IS NOT NULL),
own AS (SELECT DISTINCT search_term, tconst FROM terms JOIN movies
        ON lower(primaryTitle) LIKE '%' || lower(search_term) || '%'),
other AS (SELECT DISTINCT search_term, titleId AS tconst FROM terms
          JOIN (SELECT DISTINCT titleId, title FROM title_akas WHERE titleId IN (SELECT tconst FROM movies)) a
          ON lower(title) LIKE '%' || lower(search_term) || '%')
SELECT search_term, requests,
       (SELECT count(*) FROM own o WHERE o.search_term = t.search_term) AS title_hits,
       (SELECT count(*) FROM (SELECT tconst FROM other o WHERE o.search_term = t.search_term
                              EXCEPT SELECT tconst FROM own o WHERE o.search_term = t.search_term)) AS aka_only_hits
FROM terms t
"""
