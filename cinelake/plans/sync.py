"""Bring production in line with a snapshot, deletions and corrections included, and compare the two.

The weekly merges never delete a row and never change an alternate title.  A sync does: it
makes each production table what the snapshot says, and lists the keys that changed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.plans.ingest import SnapshotLoad
from cinelake.plans.refresh import REJECTED, STAGING, commit_loads, write_load
from cinelake.schemas import AKAS_KEY, DATASETS, TITLE_KEY
from cinelake.sources import tsv
from cinelake.sources.scratch import materialize
from cinelake.sources.warehouse import Warehouse

KEYS = {"title_basics": TITLE_KEY, "title_akas": AKAS_KEY}


def _same(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in columns])


def synced(production: DataFrame, loaded: DataFrame, rejected: DataFrame, keys: list[str]) -> DataFrame:
    """What production becomes: the distinct loaded rows, and those that the snapshot may still hold.

    A line that can't be read is no deletion.  So a production row stays if its key was not
    loaded, but its id stands on a rejected line (`rejected`, with column line).
    """
    held = rejected.select(tsv.nullify(tsv.fields("line", 1)[0]).alias(keys[0])).dropna().distinct()
    unread = production.join(held, keys[0], "left_semi").select(*production.columns).distinct()
    loaded_keys = loaded.select(*keys).distinct()
    return loaded.distinct().unionByName(unread.join(loaded_keys, _same(unread, loaded_keys, keys), "left_anti"))


def changed_keys(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """keys and change (inserted, deleted, changed) of every key whose set of distinct rows differs.

    NULL equals NULL, in keys too; repeated rows are no change.
    """
    sides = before.withColumn("_old", F.lit(True)).unionByName(after.withColumn("_old", F.lit(False)))
    rows = sides.groupBy(*before.columns).agg(F.bool_or("_old").alias("was"), F.bool_or(~F.col("_old")).alias("is"))
    by_key = rows.groupBy(*keys).agg(
        F.bool_or("was").alias("was"), F.bool_or("is").alias("is"), F.bool_or(F.col("was") != F.col("is")).alias("differs")
    )
    change = F.when(~F.col("was"), "inserted").when(~F.col("is"), "deleted").otherwise("changed")
    return by_key.where("differs").select(*keys, change.alias("change"))


def sync_snapshot(wh: Warehouse, load: SnapshotLoad) -> DataFrame:
    """Make both production tables what a snapshot says; list the keys that changed.

    Returns dataset, id, ordering (NULL for titles) and change.  Both tables change by one
    commit.  A dataset whose files are missing altogether is left alone: an absent delivery
    is no deletion of everything.  A second run for the same snapshot changes nothing.
    """
    loads = {d: write_load(wh, load, d) for d in DATASETS}
    commit_loads(wh, loads)
    before = wh.last_commit()
    new = {
        d: wh.store(d, synced(wh.table(d), wh.table(STAGING[d]), wh.table(REJECTED[d]), KEYS[d]))
        for d in DATASETS
        if loads[d].n_files
    }
    wh.commit(new)
    changes = [
        changed_keys(wh.table(d, before), wh.table(d), keys).select(
            F.lit(d).alias("dataset"),
            F.col(keys[0]).alias("id"),
            (F.col(keys[1]) if len(keys) > 1 else F.lit(None)).cast("long").alias("ordering"),
            "change",
        )
        for d, keys in KEYS.items()
    ]
    return reduce(DataFrame.unionByName, changes)


def column_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """How far the values of every column moved between two states of a table.

    Returns one row per column: rows, nulls and distinct values of both sides, and distance,
    half the sum of the differences between each value's shares of the rows, NULL being a
    value too.  It is 0 for equal shares, 1 without a common value, and NULL if a side has
    no rows.  Values are counted on every task before they are shuffled.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in before.columns))
    side = lambda df, old: df.select(F.lit(old).alias("old"), F.explode(cells).alias("cell")).select("old", "cell.*")
    counted = side(before, True).unionByName(side(after, False)).groupBy("column", "value").agg(
        F.count_if("old").alias("b"), F.count_if(~F.col("old")).alias("a")
    )
    counted = materialize(counted, "drift")
    rows = counted.groupBy("column").agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    apart = F.abs(exact("b") * exact("rows_after") - exact("a") * exact("rows_before"))
    value = F.col("value")
    found = counted.join(rows, "column").groupBy("column", "rows_before", "rows_after").agg(
        *(F.coalesce(F.sum(F.when(value.isNull(), F.col(n))), F.lit(0)).alias(f"nulls_{side}") for n, side in (("b", "before"), ("a", "after"))),
        *(F.count_if(value.isNotNull() & (F.col(n) > 0)).alias(f"distinct_{side}") for n, side in (("b", "before"), ("a", "after"))),
        F.sum(apart).cast("double").alias("apart"),
    )
    whole = F.col("rows_before").cast("double") * F.col("rows_after") * 2
    every = before.sparkSession.createDataFrame([(c,) for c in before.columns], "column string")
    counts = ["rows_before", "rows_after", "nulls_before", "nulls_after", "distinct_before", "distinct_after"]
    return every.join(found, "column", "left").select(
        "column", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.when(whole > 0, F.col("apart") / whole).alias("distance")
    )


def snapshot_drift(production: dict[str, DataFrame], load: SnapshotLoad) -> DataFrame:
    """column_drift of both datasets between production and a snapshot, before any merge."""
    parts = [
        column_drift(table, load.rows(d).select(*table.columns)).select(F.lit(d).alias("dataset"), "*")
        for d, table in production.items()
    ]
    return reduce(DataFrame.unionByName, parts)
