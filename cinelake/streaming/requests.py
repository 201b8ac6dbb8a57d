"""Streaming jobs over the dashboard's request log.

Rows that share a request_id are identical redeliveries.  Dedup state is keyed by
request_id and hash-partitioned like any shuffle, so it grows across the cluster, not on
one node.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.plans import requests as request_log
from cinelake.streaming.sinks import append_parquet, read_batches, run_available, write_batch

KPI_SCHEMA = "request_id long, total long, avg_runtime long, newest long"


def clean_request_log(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append each request to the clean table once, however late a copy arrives.

    Dedup keeps every seen request_id in state (no lateness limit), so redeliveries are
    dropped across batches and restarts; the file sink makes the append exactly-once.
    """
    return append_parquet(stream.dropDuplicates(["request_id"]), table_path, checkpoint)


def request_kpis_live(stream: DataFrame, view: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Headline figures of each newly arrived request under its own filter.

    The view is fixed for the run: it is reduced once, at start, to the small stored
    cells the figures need.  Each micro-batch's new requests (first arrivals only) are
    scored against those cells and written to the batch's own folder.
    """
    cells = request_log.view_cells(view)
    fresh = stream.dropDuplicates(["request_id"])

    def score(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several actions; keeping it avoids re-running the dedup step.
        batch.persist()
        try:
            write_batch(request_log.request_kpis_from_cells(cells, batch), out_path, batch_id)
        finally:
            batch.unpersist()

    return run_available(fresh.writeStream.foreachBatch(score), checkpoint)


def read_request_kpis(spark: SparkSession, out_path: str) -> DataFrame:
    return read_batches(spark, out_path, KPI_SCHEMA)


def per_minute_requests(stream: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """One row per counted request and its one-minute window of request time.

    A row counts when it arrived at most `lateness_minutes` after it was requested.
    Redeliveries share requested_at and session, so grouping by (window, session,
    request) removes them with the same state that the window needs; the watermark
    drops that state once the lateness limit has passed, and no on-time row is ever
    behind the watermark.
    """
    limit_us = lateness_minutes * 60 * 1_000_000
    on_time = stream.where(
        F.unix_micros("received_at") - F.unix_micros("requested_at") <= F.lit(limit_us)
    )
    grouped = on_time.withWatermark("requested_at", f"{lateness_minutes} minutes").groupBy(
        F.window("requested_at", "1 minute"), "session_id", "request_id"
    )
    return grouped.agg(F.max(request_log.has_search()).alias("search")).select(
        F.col("window.start").alias("window_start"), "session_id", "request_id", "search"
    )


def requests_per_minute_live(stream: DataFrame, out_path: str, checkpoint: str,
                             lateness_minutes: int = 10) -> StreamingQuery:
    """Write each batch's new or updated per-request rows; open windows are included."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    rows = per_minute_requests(stream, lateness_minutes)
    return run_available(rows.writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def requests_per_minute(spark: SparkSession, out_path: str) -> DataFrame:
    """Requests, distinct sessions and searches per minute from the written rows.

    A request re-emitted by a later batch carries the same values, so distinct rows are
    the counted requests.
    """
    rows = read_batches(spark, out_path, "window_start timestamp, session_id string, request_id long, search boolean")
    counted = rows.distinct()
    return counted.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.when(F.col("search"), 1)).alias("searches"),
    )
