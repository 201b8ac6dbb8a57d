"""Intermediate results written once to the cluster's shared checkpoint folder.

Iterative jobs (label propagation, pointer doubling) cut their lineage after each round.
Writing the round's result as Parquet under spark.checkpoint.dir and reading it back
does that with a single computation of the round (an RDD checkpoint of an unpersisted
DataFrame computes it twice), keeps the data columnar, and gives the optimizer real
file statistics for the next round's joins.  The files live in the shared folder, so
losing an executor loses none of them.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write `df` once to a new folder under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cinelake-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, for explicit repartitions."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(int(value), 1)
    except (TypeError, ValueError):
        return max(spark.sparkContext.defaultParallelism, 1)
