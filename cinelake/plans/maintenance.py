"""Table maintenance: compaction of exact repeated rows and the published view."""

from pyspark.sql import DataFrame

from cinelake.sources.warehouse import Warehouse


def compact(wh: Warehouse, table: str) -> DataFrame:
    """Rewrite `table` keeping one row per distinct row (NULL equal to NULL).

    Distinct rows are found by hashing whole rows, so a key repeated by many rows (such
    as a hot title) spreads over all partitions; duplicates are dropped map-side before
    the shuffle.  The new version is written beside the old one and the table is
    repointed only once it is complete, so readers see the old or the new table.
    Running it again gives the same rows.
    """
    return wh.write(table, wh.table(table).distinct())


# The clean view in Spark SQL over the production tables, whose names stand in braces.
# It states the same plan as movies.clean_movies: movies, their distinct
# regions aggregated per title first, a left join and a regroup on the view's grain.
CLEAN_MOVIES_VIEW = """
SELECT m.primaryTitle AS title, m.startYear AS release_year, m.runtimeMinutes AS runtime_mins,
       m.genres AS genres,
       CASE WHEN size(collect_set(r.region)) > 0
            THEN array_join(array_sort(collect_set(r.region)), ', ') END AS available_regions
FROM (SELECT tconst, primaryTitle, startYear, runtimeMinutes, genres
      FROM {title_basics} WHERE titleType = 'movie' AND NOT isAdult) m
LEFT JOIN (SELECT titleId, explode(collect_set(region)) AS region
           FROM {title_akas} WHERE titleId IS NOT NULL AND region IS NOT NULL
           GROUP BY titleId) r
  ON m.tconst = r.titleId
GROUP BY m.primaryTitle, m.startYear, m.runtimeMinutes, m.genres
"""


def publish_clean_movies(wh: Warehouse, name: str = "clean_movies") -> DataFrame:
    """Create or replace the clean view over the warehouse's production tables."""
    return wh.publish_view(name, CLEAN_MOVIES_VIEW)
