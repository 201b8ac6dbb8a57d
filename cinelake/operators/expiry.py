"""Replay of a time-to-live cache over timestamped requests, without per-key loops.

A request misses when its key holds no entry created less than `ttl` before it; a miss
creates an entry, and hits never renew one.  So a key's misses form a chain: its first
request, then the first request at least `ttl` after the previous miss, and so on.

The chain is found without walking a key's requests in one task:

1. successor: for each request r, the first request of its key at or after t(r) + ttl.
   Time is cut into cells of `cell` seconds dividing ttl, so that target lies in cell
   c(r) + ttl/cell at r's own offset.  Within a cell, a running minimum over offsets in
   descending order finds it (an O(n) window over one key's requests in one cell); when
   the cell has none, the first request of the next non-empty cell is taken from a
   window over the key's non-empty cells, whose size is bounded by the time span, not by
   the number of requests.
2. pointer doubling: successor^(2^i) tables for i = 0, 1, ... until every pointer runs
   out, each one join; then the chain from each key's first request is expanded through
   the tables from the largest jump down.  Rounds grow with the logarithm of the
   longest chain.  Each table is written to the shared checkpoint folder and read back,
   which cuts lineage and survives the loss of executors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.sources.scratch import materialize

_US = 1_000_000


def successors(events: DataFrame, ttl_seconds: int, cell_seconds: int) -> DataFrame:
    """(id, nxt): the first event of the same key at least ttl later, in (t, id) order.

    `events` has columns k (the key), t (microseconds) and id (unique, of any type that can
    be ordered).
    """
    if ttl_seconds % cell_seconds:
        raise ValueError("cell_seconds must divide ttl_seconds")
    width = cell_seconds * _US
    steps = ttl_seconds // cell_seconds
    e = events.select("k", "t", "id", F.floor(F.col("t") / F.lit(width)).alias("cell"))
    e = e.withColumn("off", F.col("t") - F.col("cell") * F.lit(width))
    found = F.struct(F.col("t"), F.col("id"))
    id_type = dict(events.dtypes)["id"]
    none = F.lit(None).cast(f"struct<t:bigint,id:{id_type}>")
    reqs = e.select("k", "cell", "off", F.lit(0).alias("kind"), found.alias("cand"), F.lit(None).cast(id_type).alias("src"))
    probes = e.select("k", (F.col("cell") + steps).alias("cell"), "off", F.lit(1).alias("kind"), none.alias("cand"),
                      F.col("id").alias("src"))
    w_in = Window.partitionBy("k", "cell").orderBy(F.desc("off"), F.asc("kind")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    in_cell = (
        reqs.unionByName(probes)
        .withColumn("nxt", F.min("cand").over(w_in))
        .where(F.col("kind") == 1)
        .select(F.col("src").alias("id"), "k", "cell", F.col("nxt.id").alias("nxt"))
    )
    firsts = e.groupBy("k", "cell").agg(F.min(found).alias("cand")).withColumn("kind", F.lit(1))
    asks = in_cell.where(F.col("nxt").isNull()).select("k", "cell").distinct().select(
        "k", "cell", none.alias("cand"), F.lit(0).alias("kind"))
    w_after = Window.partitionBy("k").orderBy(F.desc("cell"), F.asc("kind")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    after = (
        firsts.unionByName(asks)
        .withColumn("later", F.min("cand").over(w_after))
        .where(F.col("kind") == 0)
        .select("k", "cell", F.col("later.id").alias("after"))
    )
    return in_cell.join(after, ["k", "cell"], "left").select(
        "id", F.coalesce("nxt", "after").alias("nxt")
    )


def chain_members(heads: DataFrame, nxt: DataFrame, max_steps: int) -> DataFrame:
    """Ids reached from `heads` (column id) by following nxt (columns id, nxt).

    `max_steps` bounds the number of steps on any chain; the jump tables cover it.
    """
    jumps = [materialize(nxt.select("id", F.col("nxt").alias("j")), "cache-jumps")]
    while (1 << len(jumps)) <= max_steps:
        a, b = jumps[-1].alias("a"), jumps[-1].alias("b")
        doubled = a.join(b, F.col("a.j") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.j").alias("j")).where(F.col("j").isNotNull())
        jumps.append(materialize(doubled, "cache-jumps"))
    reached = heads.select("id").distinct()
    for table in reversed(jumps):
        step = reached.join(table, "id").where(F.col("j").isNotNull()).select(F.col("j").alias("id"))
        reached = materialize(reached.unionByName(step).distinct(), "cache-misses")
    return reached


def cache_misses(events: DataFrame, ttl_seconds: int = 600, cell_seconds: int = 60) -> DataFrame:
    """(id, miss) for every event: whether it found no live entry for its key.

    `events` has k (key), t (microseconds) and id (unique); order within a key is (t, id).
    Misses of one key lie at least ttl apart, so no chain is longer than the time span
    divided by ttl, plus one; that bounds the doubling (one small aggregate).
    """
    span = events.agg((F.max("t") - F.min("t")).alias("span")).first()["span"] or 0
    max_steps = int(span // (ttl_seconds * _US)) + 1
    heads = events.groupBy("k").agg(F.min(F.struct("t", "id")).alias("h")).select(F.col("h.id").alias("id"))
    misses = chain_members(heads, successors(events, ttl_seconds, cell_seconds), max_steps)
    return events.join(misses.withColumn("miss", F.lit(True)), "id", "left").select(
        "id", F.coalesce("miss", F.lit(False)).alias("miss")
    )
