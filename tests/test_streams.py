"""Streaming jobs equal their batch counterparts across a stop and restart."""

import os

from pyspark.sql import functions as F

from cinelake.plans import requests as request_log
from cinelake.streaming import requests as request_stream


def _feed(spark, df, folder, parts):
    """Write `df` in received_at order as one file per part, oldest first."""
    cuts = df.approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("t") > lo)
        if hi is not None:
            cond = cond & (F.col("t") <= hi)
        df.where(cond).drop("t").coalesce(1).write.mode("append").parquet(folder)


def _requests(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "filter_requests.parquet"))
    return df.withColumn("t", F.unix_micros("received_at").cast("double"))


def test_dedup_and_per_minute_streams_survive_a_restart(spark, data_root, scratch):
    reqs = _requests(spark, data_root)
    schema = reqs.drop("t").schema
    source, clean, minute = f"{scratch}/src", f"{scratch}/clean", f"{scratch}/minute"
    first, rest = reqs.where(F.col("t") <= reqs.approxQuantile("t", [0.5], 0.0)[0]), None
    rest = reqs.subtract(first)
    for part in (first, rest):
        _feed(spark, part, source, 3)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        request_stream.clean_request_log(stream, clean, f"{scratch}/ck1")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        request_stream.requests_per_minute_live(stream, minute, f"{scratch}/ck2")
    batch = request_log.unique_requests(reqs.drop("t"))
    got = spark.read.parquet(clean)
    assert got.count() == batch.count() == got.select("request_id").distinct().count()
    on_time = batch.where(F.unix_micros("received_at") - F.unix_micros("requested_at") <= 600_000_000)
    want = on_time.groupBy(F.window("requested_at", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("session_id").alias("sessions"),
        F.count(F.when(request_log.has_search(), 1)).alias("searches"),
    )
    per_minute = request_stream.requests_per_minute(spark, minute)
    assert sorted(map(tuple, per_minute.collect())) == sorted(map(tuple, want.collect()))
