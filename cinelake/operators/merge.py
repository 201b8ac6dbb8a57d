"""Merges of a snapshot into production tables, expressed as joins.

Rows whose key has a NULL part never match anything, so they are split off before the
join and handled without a shuffle: that keeps an accumulation of NULL-key rows from
landing in one join partition.  Everything else is one hash-partitioned join.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The merge source holds a non-null key on more than one row."""


def key_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def differs(old: Column, new: Column, null_safe: bool = False) -> Column:
    """Whether a tracked value changed.

    Three-valued (default): both non-null and unequal.  Null-safe: unequal with NULL
    treated as a value.
    """
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def any_changed(tracked: list[str], null_safe: bool = False, old: str = "t", new: str = "s") -> Column:
    return reduce(or_, [differs(F.col(f"{old}.{c}"), F.col(f"{new}.{c}"), null_safe) for c in tracked])


def changed_columns(tracked: list[str], null_safe: bool = True, old: str = "t", new: str = "s") -> Column:
    """Names of the tracked columns that differ, in the given order."""
    flags = [F.when(differs(F.col(f"{old}.{c}"), F.col(f"{new}.{c}"), null_safe), F.lit(c)) for c in tracked]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def duplicate_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """Non-null keys held by two or more source rows, with rows and distinct rows."""
    present = source.where(key_present(keys))
    counted = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    dups = counted.where(F.col("rows") > 1)
    distinct_rows = (
        present.join(dups.select(*keys), keys, "left_semi")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return dups.join(distinct_rows, keys)


def require_unique_keys(source: DataFrame, keys: list[str]) -> None:
    """Raise DuplicateKeyError when a non-null key repeats in the source."""
    present = source.where(key_present(keys))
    dup = present.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"source key {dup[0][:-1]} occurs {dup[0][-1]} times")


def classify(target: DataFrame, source: DataFrame, keys: list[str], tracked: list[str],
             null_safe: bool = False) -> DataFrame:
    """Every merge row labelled: _class is insert, update, unchanged or retained.

    Struct columns `t` and `s` hold the target and source row, NULL when that side is
    absent.  NULL-key rows of either side are unmatched by definition.
    """
    cols = target.columns
    row_type = target.select(F.struct(*cols).alias("r")).schema["r"].dataType
    absent = F.lit(None).cast(row_type)
    t_null = target.where(~key_present(keys)).select(F.struct(*cols).alias("t"), absent.alias("s"))
    s_null = source.where(~key_present(keys)).select(absent.alias("t"), F.struct(*cols).alias("s"))
    t = target.where(key_present(keys)).select(*keys, F.struct(*cols).alias("t"))
    s = source.where(key_present(keys)).select(*keys, F.struct(*cols).alias("s"))
    matched = t.join(s, keys, "full_outer").select("t", "s")
    both = matched.unionByName(t_null).unionByName(s_null)
    label = (
        F.when(F.col("t").isNull(), F.lit("insert"))
        .when(F.col("s").isNull(), F.lit("retained"))
        .when(any_changed(tracked, null_safe), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return both.withColumn("_class", label)


def upsert_rows(classified: DataFrame, columns: list[str], tracked: list[str]) -> DataFrame:
    """The merged table from classified rows: updates take the source's tracked values."""
    out = []
    for c in columns:
        if c in tracked:
            out.append(
                F.when(F.col("_class") == "update", F.col(f"s.{c}"))
                .when(F.col("_class") == "insert", F.col(f"s.{c}"))
                .otherwise(F.col(f"t.{c}"))
                .alias(c)
            )
        else:
            out.append(F.when(F.col("_class") == "insert", F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return classified.select(*out)


def upsert(target: DataFrame, source: DataFrame, keys: list[str], tracked: list[str],
           null_safe: bool = False) -> DataFrame:
    """Upsert: changed matched rows take the source's tracked columns, new rows are added.

    A target row matching no source row stays; nothing is deleted.  Call
    require_unique_keys first: a repeated source key makes the update ambiguous.
    """
    return upsert_rows(classify(target, source, keys, tracked, null_safe), target.columns, tracked)


def new_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key equals no target key; a key with a NULL part never matches."""
    present = source.where(key_present(keys))
    absent = source.where(~key_present(keys))
    target_keys = target.where(key_present(keys)).select(*keys)
    return present.join(target_keys, keys, "left_anti").unionByName(absent)


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-only merge: every target row unchanged, plus the source's new-key rows."""
    return target.unionByName(new_rows(target, source, keys).select(*target.columns))
