"""The landing area as its object notifications describe it.

Notifications can be delivered twice, arrive late or out of order; every function here
works from event times, never arrival order, so the answer is the same however the
notifications were delivered.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.schemas import AKAS_FILE_PATTERN, TITLES_FILE_PATTERN


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event_id (redeliveries are identical copies)."""
    return events.dropDuplicates(["event_id"])


def snapshot_of(path: Column | str) -> Column:
    """A landed object's snapshot id: the first '/'-separated segment of its key."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", 1)


def inventory(events: DataFrame) -> DataFrame:
    """Objects currently present: each path's latest notification, when it is a put.

    A put and a delete with the same latest event_time resolve to the delete.  The latest
    notification is picked with a max over a struct, which aggregates map-side.
    """
    latest = unique_events(events).groupBy("path").agg(
        F.max(
            F.struct(
                F.col("event_time"),
                (F.col("event_type") == "delete").alias("is_delete"),
                F.col("size_bytes"),
            )
        ).alias("last")
    )
    return latest.where(~F.col("last.is_delete")).select(
        "path",
        F.col("last.size_bytes").alias("size_bytes"),
        F.col("last.event_time").alias("modified_at"),
    )


def route(objects: DataFrame) -> DataFrame:
    """Dataset folder and routing key derived from each object's file name."""
    name = F.substring_index("path", "/", -1)
    dataset = F.translate(F.substring_index(name, ".tsv", 1), ".", "_")
    return objects.select(
        "path",
        name.alias("name"),
        dataset.alias("dataset"),
        F.concat(dataset, F.lit("/"), name).alias("route_key"),
    )


def full_match(col: Column | str, pattern: str) -> Column:
    """The whole value matches a Java regular expression (case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("^(?:" + pattern + ")$")


def select_files(objects: DataFrame, folder: str, pattern: str) -> DataFrame:
    """Objects under `folder` whose whole key matches `pattern`."""
    return objects.where(F.col("path").startswith(folder) & full_match("path", pattern)).select(
        "path", "size_bytes"
    )


def snapshot_readiness(objects: DataFrame) -> DataFrame:
    """Per snapshot: selected data files of each dataset, ready markers, bytes, readiness."""
    snap = snapshot_of("path")

    def under(name: str) -> Column:
        return F.col("path").startswith(F.concat(snap, F.lit("/" + name + "/")))

    is_basics = under("title_basics") & full_match("path", TITLES_FILE_PATTERN)
    is_akas = under("title_akas") & full_match("path", AKAS_FILE_PATTERN)
    is_marker = under("_ready")
    out = objects.groupBy(snap.alias("snapshot_id")).agg(
        F.count(F.when(is_basics, 1)).alias("basics_files"),
        F.count(F.when(is_akas, 1)).alias("akas_files"),
        F.count(F.when(is_marker, 1)).alias("markers"),
        F.sum(F.when(is_basics | is_akas, F.col("size_bytes"))).alias("bytes"),
    )
    return out.select(
        "snapshot_id", "basics_files", "akas_files", "markers",
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        ((F.col("markers") > 0) & (F.col("basics_files") > 0) & (F.col("akas_files") > 0)).alias("ready"),
    )


def late_notifications(events: DataFrame, hours: float = 1.0) -> DataFrame:
    """Notifications received more than `hours` after their event time.

    overtaken marks a late notification received after some notification of a later
    snapshot.  The earliest arrival per snapshot is a tiny table (one row per snapshot),
    so the suffix minimum over snapshot ids runs in a single small window.
    """
    ev = unique_events(events).withColumn("snapshot_id", snapshot_of("path"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    late = ev.where(delay_us > F.lit(int(hours * 3600 * 1_000_000)))
    first_seen = ev.groupBy("snapshot_id").agg(F.min("received_at").alias("first_received"))
    later = Window.orderBy(F.desc("snapshot_id")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = first_seen.select(
        "snapshot_id", F.min("first_received").over(later).alias("later_first_received")
    )
    joined = late.join(suffix, "snapshot_id", "left")
    return joined.select(
        "event_id",
        "path",
        "snapshot_id",
        F.floor((F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000))
        .cast("long")
        .alias("delay_seconds"),
        F.coalesce(F.col("later_first_received") < F.col("received_at"), F.lit(False)).alias("overtaken"),
    )


def arrivals(events: DataFrame) -> DataFrame:
    """Per snapshot with a put: puts, data puts, their bytes, first and last put time."""
    puts = events.where(F.col("event_type") == "put")
    is_data = full_match("path", TITLES_FILE_PATTERN) | full_match("path", AKAS_FILE_PATTERN)
    return puts.groupBy(snapshot_of("path").alias("snapshot_id")).agg(
        F.count(F.lit(1)).alias("puts"),
        F.count(F.when(is_data, 1)).alias("data_puts"),
        F.coalesce(F.sum(F.when(is_data, F.col("size_bytes"))), F.lit(0)).cast("long").alias("bytes"),
        F.min("event_time").alias("first_put"),
        F.max("event_time").alias("last_put"),
    )


# Reference SQL (DuckDB dialect) over the notifications table, stating what the
# default-parameter landing queries return; tests compare the DataFrames with them.
_OBJECTS_CTE = """
WITH ev AS (SELECT DISTINCT * FROM landing_events),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY event_time DESC, event_type = 'delete' DESC,
                                                          size_bytes DESC) AS rn
  FROM ev
), objects AS (
  SELECT path, size_bytes, event_time AS modified_at FROM ranked WHERE rn = 1 AND event_type = 'put'
)
"""

LANDING_INVENTORY_SQL = _OBJECTS_CTE + "SELECT * FROM objects"

LANDING_ROUTE_SQL = _OBJECTS_CTE + """
, named AS (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM objects)
, routed AS (
  SELECT path, name,
         replace(CASE WHEN strpos(name, '.tsv') > 0 THEN substr(name, 1, strpos(name, '.tsv') - 1) ELSE name END,
                 '.', '_') AS dataset
  FROM named
)
SELECT path, name, dataset, dataset || '/' || name AS route_key FROM routed
"""

SCAN_FILE_PATTERN_SQL = _OBJECTS_CTE + """
SELECT path, size_bytes FROM objects
WHERE starts_with(path, '20260111/title_basics/') AND regexp_full_match(path, '.*title.basics.tsv.gz')
"""

SNAPSHOT_READINESS_SQL = _OBJECTS_CTE + """
, tagged AS (
  SELECT split_part(path, '/', 1) AS snapshot_id, size_bytes,
         starts_with(path, split_part(path, '/', 1) || '/title_basics/')
           AND regexp_full_match(path, '.*title.basics.tsv.gz') AS is_basics,
         starts_with(path, split_part(path, '/', 1) || '/title_akas/')
           AND regexp_full_match(path, '.*title.akas.tsv.gz') AS is_akas,
         starts_with(path, split_part(path, '/', 1) || '/_ready/') AS is_marker
  FROM objects
), counted AS (
  SELECT snapshot_id,
         CAST(count(*) FILTER (WHERE is_basics) AS BIGINT) AS basics_files,
         CAST(count(*) FILTER (WHERE is_akas) AS BIGINT) AS akas_files,
         CAST(count(*) FILTER (WHERE is_marker) AS BIGINT) AS markers,
         CAST(coalesce(sum(size_bytes) FILTER (WHERE is_basics OR is_akas), 0) AS BIGINT) AS bytes
  FROM tagged GROUP BY snapshot_id
)
SELECT *, markers > 0 AND basics_files > 0 AND akas_files > 0 AS ready FROM counted
"""

LATE_NOTIFICATIONS_SQL = """
WITH ev AS (SELECT DISTINCT *, split_part(path, '/', 1) AS snapshot_id FROM landing_events)
SELECT e.event_id, e.path, e.snapshot_id,
       CAST(floor((epoch_us(e.received_at) - epoch_us(e.event_time)) / 1000000) AS BIGINT) AS delay_seconds,
       EXISTS (SELECT 1 FROM ev o WHERE o.snapshot_id > e.snapshot_id AND o.received_at < e.received_at) AS overtaken
FROM ev e
WHERE epoch_us(e.received_at) - epoch_us(e.event_time) > CAST(3600000000 AS BIGINT)
"""
