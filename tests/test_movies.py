"""The clean view and the dashboard panels on small made-up rows with odd cases."""

from cinelake.functions.text import contains_pattern
from cinelake.operators.filters import MovieFilter
from cinelake.plans import movies, quality
from tests.rows import akas, titles


def _view(spark):
    return movies.clean_movies(titles(spark), akas(spark))


def test_clean_view_grain_and_regions(spark):
    rows = {(r.title, r.release_year): r for r in _view(spark).collect()}
    assert len(rows) == 7
    assert rows[("Alpha", 2000)].available_regions == "DE, FR, US"  # two look-alike ids merged
    assert rows[("beta_50%", 1995)].available_regions is None  # only a NULL region
    assert rows[("Epsilon", 2010)].available_regions == "Unknown"
    assert rows[("Nobody", 2005)].available_regions is None  # NULL-key rows collapse, match nothing
    assert ("Gamma", 2001) not in rows and ("Delta", 2001) not in rows and ("Eta", 2010) not in rows


def test_kpis_and_empty_input(spark):
    view = _view(spark)
    k = movies.kpi_summary(view).first()
    assert (k.total, k.avg_runtime, k.newest) == (5, 74, 2010)  # 295 / 4 = 73.75
    e = movies.kpi_summary(view, MovieFilter(1890, 1891)).first()
    assert (e.total, e.avg_runtime, e.newest) == (0, None, None)


def test_trend_histogram_and_top_lists(spark):
    view = _view(spark)
    assert [tuple(r) for r in movies.release_trend(view).collect()] == [(1995, 1), (2000, 1), (2005, 1), (2010, 2)]
    assert [tuple(r) for r in movies.runtime_histogram(view).collect()] == [(70, 1), (100, 1), (120, 1)]
    assert [tuple(r) for r in movies.top_genres(view).collect()] == [("Drama", 2), ("Action", 1), ("Comedy", 1)]
    assert [tuple(r) for r in movies.top_regions(view).collect()] == [("DE", 1), ("FR", 1), ("GB", 1), ("US", 1)]


def test_genre_terms_are_case_insensitive_substrings(spark):
    view = _view(spark)
    assert movies.kpi_summary(view, MovieFilter(genres=("action",))).first().total == 1
    assert movies.kpi_summary(view, MovieFilter(genres=("drama", "COMEDY"))).first().total == 3


def test_search_keeps_wildcards_and_orders_newest_first(spark):
    view = _view(spark)
    hits = [r.title for r in movies.search_titles(view, term="A_").collect()]
    assert hits == ["Alpha", "beta_50%"]
    assert movies.search_titles(view, term="").count() == movies.browse_titles(view).count() == 5


def test_backslash_is_an_ordinary_character(spark):
    df = spark.createDataFrame([("a\\b",), ("ab",), ("A\\B c",)], "t string")
    got = sorted(r.t for r in df.where(contains_pattern("t", "a\\b")).collect())
    assert got == ["A\\B c", "a\\b"]


def test_dashboard_page_equals_its_panels(spark):
    view = _view(spark)
    page = movies.dashboard_page(view)
    counts = {r.panel: r["count"] for r in page.groupBy("panel").count().collect()}
    assert counts == {"kpi": 3, "trend": 4, "runtime": 3, "genres": 3, "regions": 4, "titles": 5}
    genres = [(r.label, r.value) for r in page.where("panel = 'genres'").orderBy("position").collect()]
    assert genres == [("Drama", 2), ("Action", 1), ("Comedy", 1)]


def test_lookalikes_and_outliers(spark):
    look = quality.lookalike_titles(titles(spark)).collect()
    assert [(r.title, r.ids, r.tconsts) for r in look] == [("Alpha", 2, ["tt1", "tt2"])]
    kinds = sorted((r.title, r.kind) for r in quality.runtime_outliers(_view(spark)).collect())
    assert kinds == [(" Padded ", "long"), ("beta_50%", "zero")]


def test_panels_without_regions_do_not_scan_akas(spark):
    plan = movies.kpi_summary(_view(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "titleId" not in plan and "region" not in plan


def test_no_python_udf_or_cartesian_product(spark):
    for df in (movies.top_regions(_view(spark)), movies.dashboard_page(_view(spark))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
