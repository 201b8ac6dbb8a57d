"""Library jobs equal their reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from cinelake import jobs
from cinelake.plans import movies, quality, search
from cinelake.plans import requests as request_log
from cinelake.sources import landing

CASES = {
    "clean_movies": movies.CLEAN_MOVIES_SQL,
    "kpi_summary": movies.KPI_SUMMARY_SQL,
    "top_genres": movies.TOP_GENRES_SQL,
    "top_regions": movies.TOP_REGIONS_SQL,
    "search_titles": movies.SEARCH_TITLES_SQL,
    "kpi_by_menu_genre": quality.KPI_BY_MENU_GENRE_SQL,
    "genre_pairs": quality.GENRE_PAIRS_SQL,
    "genre_vocabulary": quality.GENRE_VOCABULARY_SQL,
    "titles_per_region": quality.TITLES_PER_REGION_SQL,
    "landing_inventory": landing.LANDING_INVENTORY_SQL,
    "late_notifications": landing.LATE_NOTIFICATIONS_SQL,
    "request_kpis": request_log.REQUEST_KPIS_SQL,
    "request_search_hits": request_log.REQUEST_SEARCH_HITS_SQL,
    "aka_search_gain": search.AKA_SEARCH_GAIN_SQL,
}
TABLES = ["title_basics", "title_akas", "landing_events", "filter_requests"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    res = con.execute(CASES[name])
    assert [d[0] for d in res.description] == df.columns
    want = Counter(tuple(_norm(v) for v in r) for r in res.fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == want


def test_dashboard_page_panels_equal_their_queries(spark, sf001):
    view = jobs.clean_movies(spark, sf001)
    from cinelake.plans import movies as m

    page = {}
    for r in m.dashboard_page(view).collect():
        page.setdefault(r.panel, []).append((r.position, r.label, r.value))
    k = m.kpi_summary(view).first()
    assert sorted(page["kpi"]) == [(1, "total", k.total), (2, "avg_runtime", k.avg_runtime), (3, "newest", k.newest)]
    expected = {
        "trend": [(str(r.release_year), r.total_movies) for r in m.release_trend(view).collect()],
        "runtime": [(str(r.runtime_bucket), r.total_movies) for r in m.runtime_histogram(view).collect()],
        "genres": [(r.genre, r.total_movies) for r in m.top_genres(view).collect()],
        "regions": [(r.region_code, r.total_movies) for r in m.top_regions(view).collect()],
        "titles": [(r.title, r.release_year) for r in m.browse_titles(view).collect()],
    }
    for panel, rows in expected.items():
        assert [(label, value) for _, label, value in sorted(page[panel])] == rows, panel
