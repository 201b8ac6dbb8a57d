"""Versioned tables: atomic replacement, compaction and the published view."""

import uuid

from cinelake.plans import movies
from cinelake.plans.maintenance import compact, publish_clean_movies
from cinelake.schemas import AKAS, TITLES
from cinelake.sources.warehouse import Warehouse
from tests.rows import AKA_ROWS, TITLE_ROWS, akas, titles


def _warehouse(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", f"t_{uuid.uuid4().hex[:8]}")
    wh.write("title_basics", titles(spark))
    wh.write("title_akas", akas(spark))
    return wh


def test_compaction_keeps_distinct_rows_and_is_idempotent(spark, scratch):
    wh = _warehouse(spark, scratch)
    once = sorted(map(str, compact(wh, "title_basics").collect()))
    assert len(once) == len(set(TITLE_ROWS)) == len(TITLE_ROWS) - 1
    assert sorted(map(str, compact(wh, "title_basics").collect())) == once
    assert compact(wh, "title_akas").count() == len(set(AKA_ROWS))


def test_view_is_current_after_a_write(spark, scratch):
    wh = _warehouse(spark, scratch)
    view = publish_clean_movies(wh)
    expected = movies.clean_movies(titles(spark), akas(spark))
    assert sorted(map(str, view.collect())) == sorted(map(str, expected.collect()))
    extra = spark.createDataFrame([("tt50", "movie", "New", "New", False, 2020, None, 95, "Drama")], TITLES)
    wh.write("title_basics", wh.table("title_basics").unionByName(extra))
    assert wh.table("clean_movies").where("title = 'New'").count() == 1
    publish_clean_movies(wh)  # publishing again replaces the definition
    assert wh.table("clean_movies").count() == expected.count() + 1


def test_clone_copies_schema_and_rows(spark, scratch):
    wh = _warehouse(spark, scratch)
    clone = wh.clone("title_akas", "akas_copy")
    assert clone.schema == spark.createDataFrame([], AKAS).schema
    assert clone.count() == len(AKA_ROWS)
