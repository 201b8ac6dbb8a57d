"""Refresh production as each snapshot's ready marker lands.

Markers are small text files `<root>/<snapshot>/_ready/<name>.txt` holding their
snapshot id; they are written after the snapshot's data files.  The marker stream's file
source remembers which markers it has read in the checkpoint.  That a snapshot is applied is
part of the commit that makes its tables current, so a snapshot with several markers, or a
batch replayed after a stop at any point, is refreshed once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.plans import refresh
from cinelake.plans.ingest import SnapshotLoad
from cinelake.sources.warehouse import Warehouse
from cinelake.streaming.sinks import run_available

APPLIED_SCHEMA = (
    "snapshot_id string, titles_inserted long, titles_updated long, akas_inserted long, "
    "titles_rows long, akas_rows long"
)


def marker_stream(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot ids read from ready markers as they land under `root`."""
    lines = spark.readStream.text(f"{root.rstrip('/')}/*/_ready/")
    return lines.select(F.trim("value").alias("snapshot_id")).where(F.col("snapshot_id") != "")


def applied(wh: Warehouse) -> DataFrame:
    """One row per snapshot that production holds, with its refresh counts."""
    rows = []
    for _, commit in refresh.applied_refreshes(wh):
        t, a = commit["counts"]["title_basics"], commit["counts"]["title_akas"]
        rows.append(
            (commit["refresh"], t["inserted"], t["updated"], a["inserted"], t["rows_after"], a["rows_after"])
        )
    return wh.spark.createDataFrame(rows, APPLIED_SCHEMA)


def refresh_on_arrival(spark: SparkSession, markers: DataFrame, wh: Warehouse,
                       load_for: Callable[[str], SnapshotLoad], checkpoint: str) -> StreamingQuery:
    """Refresh each newly marked snapshot once, in ascending id order within a batch.

    `markers` is a stream of snapshot ids (marker_stream); `load_for` maps an id to its
    SnapshotLoad.  Only the distinct marker ids of a batch reach the driver (one per
    snapshot); the loads and merges themselves run on the cluster.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        ids = sorted(r.snapshot_id for r in batch.select("snapshot_id").distinct().collect())
        done = {commit["refresh"] for _, commit in refresh.applied_refreshes(wh)}
        for sid in ids:
            if sid not in done:
                refresh.weekly_refresh(spark, wh, load_for(sid))

    return run_available(markers.writeStream.foreachBatch(apply_batch), checkpoint)
