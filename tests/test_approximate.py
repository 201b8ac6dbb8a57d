"""Approximate reports stay within their stated error bounds of the exact figures."""

import math

from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.plans import requests as request_log


def test_titles_per_region_within_five_percent(spark, sf001):
    akas = spark.read.parquet(f"{sf001}/title_akas.parquet").where("region IS NOT NULL AND titleId IS NOT NULL")
    exact = {r.region: r.n for r in akas.groupBy("region").agg(F.count_distinct("titleId").alias("n")).collect()}
    approx = {r.region: r.approx_titles for r in jobs.approx_titles_per_region(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_sessions_within_three_percent(spark, sf001):
    reqs = spark.read.parquet(f"{sf001}/filter_requests.parquet")
    day = request_log.utc_day("requested_at")
    exact = {r.day: (r.requests, r.sessions) for r in reqs.groupBy(day.alias("day")).agg(
        F.count_distinct("request_id").alias("requests"), F.count_distinct("session_id").alias("sessions")).collect()}
    for r in jobs.approx_daily_sessions(spark, sf001).collect():
        requests, sessions = exact[r.day]
        assert r.requests == requests and abs(r.approx_sessions - sessions) <= 0.03 * sessions


def test_heavy_hitters_meet_their_bounds(spark, sf001):
    reqs = request_log.unique_requests(spark.read.parquet(f"{sf001}/filter_requests.parquet"))
    terms = reqs.select(request_log.normalise_term("search_term").alias("term")).where("term IS NOT NULL")
    exact = {r.term: r["count"] for r in terms.groupBy("term").count().collect()}
    n = sum(exact.values())
    got = {r.term: r.approx_requests for r in jobs.approx_search_term_counts(spark, sf001).collect()}
    assert all(t in got for t, c in exact.items() if c >= 0.001 * n)
    assert all(exact[t] >= 0.0005 * n and abs(c - exact[t]) <= 0.0005 * n for t, c in got.items())


def test_runtime_quantiles_within_rank_bound(spark, sf001):
    view = jobs.clean_movies(spark, sf001).where("release_year BETWEEN 1990 AND 2026 AND runtime_mins IS NOT NULL")
    groups = {None: sorted(r.runtime_mins for r in view.select("runtime_mins").collect())}
    for r in view.where("genres IS NOT NULL AND genres <> '\\\\N'").select(
            "runtime_mins", F.explode(F.split("genres", ",")).alias("g")).collect():
        groups.setdefault(r.g.strip(" "), []).append(r.runtime_mins)
    for r in jobs.approx_runtime_quantiles(spark, sf001).collect():
        values = sorted(groups[r.genre])
        assert r.movies == len(values)
        for q, got in ((0.5, r.median_runtime), (0.9, r.p90_runtime)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9
