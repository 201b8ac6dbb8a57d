"""Sinks shared by the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Start a configured DataStreamWriter on what has arrived, wait until it stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def append_parquet(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to Parquet at `path` through the file sink.

    The file sink records committed files in its own log, so a batch replayed after a
    failure never adds its rows twice, and batch readers see only committed files.
    """
    return run_available(df.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing an earlier attempt.

    A batch replayed after a failure rewrites the same folder with the same rows, which
    makes foreachBatch output exactly-once.
    """
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written by write_batch under `path`, without the batch column."""
    from cinelake.plans.refresh import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def latest_batch(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the newest batch folder under `path` (complete-mode results)."""
    from cinelake.plans.refresh import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = BATCH_COLUMN + "="
    ids = [
        int(s.getPath().getName()[len(prefix):])
        for s in fs.listStatus(p)
        if s.getPath().getName().startswith(prefix)
    ]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{prefix}{max(ids)}")
