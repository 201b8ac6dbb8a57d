"""Runnable jobs: each takes a SparkSession and the folder holding the catalog tables.

These wire the plans to table files with the dashboard's default parameters; the plans
themselves take DataFrames and parameters and can be composed freely.
"""

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import movies, quality, search
from cinelake.plans import requests as request_log
from cinelake.schemas import TITLES_FILE_PATTERN
from cinelake.sources import landing
from cinelake.sources.tables import catalog_tables, read_table


def clean_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The clean view, which SQL in this session can read as `clean_movies` from then on."""
    titles, akas = catalog_tables(spark, folder)
    view = movies.clean_movies(titles, akas)
    view.createOrReplaceTempView("clean_movies")
    return view


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return movies.kpi_summary(clean_movies(spark, folder))


def release_trend(spark: SparkSession, folder: str) -> DataFrame:
    return movies.release_trend(clean_movies(spark, folder))


def runtime_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return movies.runtime_histogram(clean_movies(spark, folder))


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    return movies.top_genres(clean_movies(spark, folder))


def top_regions(spark: SparkSession, folder: str) -> DataFrame:
    return movies.top_regions(clean_movies(spark, folder))


def search_titles(spark: SparkSession, folder: str) -> DataFrame:
    return movies.search_titles(clean_movies(spark, folder), term="meridian")


def browse_titles(spark: SparkSession, folder: str) -> DataFrame:
    return movies.browse_titles(clean_movies(spark, folder))


def dashboard_page(spark: SparkSession, folder: str) -> DataFrame:
    return movies.dashboard_page(clean_movies(spark, folder))


# Catalog and view reports -------------------------------------------------------------


def genre_year_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return quality.genre_year_matrix(clean_movies(spark, folder))


def region_year_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return quality.region_year_matrix(clean_movies(spark, folder))


def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.genre_pairs(clean_movies(spark, folder))


def runtime_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return quality.runtime_by_genre(clean_movies(spark, folder))


def approx_runtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_runtime_quantiles(clean_movies(spark, folder))


def kpi_by_menu_genre(spark: SparkSession, folder: str) -> DataFrame:
    return quality.kpi_by_menu_genre(clean_movies(spark, folder))


def runtime_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.runtime_outliers(clean_movies(spark, folder))


def titles_per_region(spark: SparkSession, folder: str) -> DataFrame:
    titles, akas = catalog_tables(spark, folder)
    return quality.titles_per_region(titles, akas)


def approx_titles_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_titles_per_region(read_table(spark, folder, "title_akas"))


def year_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.year_anomalies(read_table(spark, folder, "title_basics"))


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.genre_vocabulary(read_table(spark, folder, "title_basics"))


def orphan_akas(spark: SparkSession, folder: str) -> DataFrame:
    titles, akas = catalog_tables(spark, folder)
    return quality.orphan_akas(akas, titles)


def duplicate_aka_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_aka_keys(read_table(spark, folder, "title_akas"))


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    titles, akas = catalog_tables(spark, folder)
    return quality.null_key_rows(titles, akas)


def lookalike_titles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lookalike_titles(read_table(spark, folder, "title_basics"))


def title_text_issues(spark: SparkSession, folder: str) -> DataFrame:
    return quality.title_text_issues(read_table(spark, folder, "title_basics"))


def lookalike_clusters(spark: SparkSession, folder: str) -> DataFrame:
    titles, akas = catalog_tables(spark, folder)
    return quality.lookalike_clusters(titles, akas)


def akas_per_title_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.akas_per_title_stats(read_table(spark, folder, "title_akas"))


# Landing area ---------------------------------------------------------------------------


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    return landing.inventory(read_table(spark, folder, "landing_events"))


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _objects(spark, folder)


def landing_route(spark: SparkSession, folder: str) -> DataFrame:
    return landing.route(_objects(spark, folder))


def scan_file_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return landing.select_files(_objects(spark, folder), "20260111/title_basics/", TITLES_FILE_PATTERN)


def snapshot_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return landing.snapshot_readiness(_objects(spark, folder))


def late_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return landing.late_notifications(read_table(spark, folder, "landing_events"))


# Request log ----------------------------------------------------------------------------


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "filter_requests")


def distinct_filters(spark: SparkSession, folder: str) -> DataFrame:
    return request_log.distinct_filters(_requests(spark, folder))


def popular_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return request_log.popular_search_terms(_requests(spark, folder))


def approx_search_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return request_log.search_term_counts(_requests(spark, folder))


def session_activity(spark: SparkSession, folder: str) -> DataFrame:
    return request_log.session_activity(_requests(spark, folder))


def request_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return request_log.request_lateness(_requests(spark, folder))


def approx_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return request_log.approx_daily_sessions(_requests(spark, folder))


def cache_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    return request_log.cache_hit_rate(_requests(spark, folder))


def cache_hit_rate_by_panel(spark: SparkSession, folder: str) -> DataFrame:
    return request_log.cache_hit_rate_by_panel(_requests(spark, folder))


def aka_search_gain(spark: SparkSession, folder: str) -> DataFrame:
    return search.aka_search_gain(*catalog_tables(spark, folder), _requests(spark, folder))


def request_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return request_log.request_kpis(clean_movies(spark, folder), _requests(spark, folder))


def request_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    return request_log.request_search_hits(clean_movies(spark, folder), _requests(spark, folder))
