"""Streaming view of the landing area's notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinelake.sources import landing
from cinelake.streaming.sinks import latest_batch, run_available, write_batch

ARRIVALS_SCHEMA = (
    "snapshot_id string, puts long, data_puts long, bytes long, first_put timestamp, last_put timestamp"
)


def arrivals_live(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Per-snapshot arrival counts, kept current as notifications stream in.

    Redeliveries are dropped by event_id however late they come (the dedup state holds
    one entry per notification), and the per-snapshot aggregate lives in state, so late
    notifications still count in full.  Each batch writes the complete, small result.
    """
    deduped = stream.dropDuplicates(["event_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    agg = landing.arrivals(deduped)
    return run_available(agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def read_arrivals(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_batch(spark, out_path, ARRIVALS_SCHEMA)
