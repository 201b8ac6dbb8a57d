"""Comparisons of production with a snapshot, and of snapshots with each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.merge import changed_columns, differs, key_present
from cinelake.schemas import AKAS, AKAS_KEY, TITLE_KEY, TITLES, TRACKED


def _pairs(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target and source rows with equal non-null keys, as structs `t` and `s`."""
    t = target.where(key_present(keys)).select(*keys, F.struct(*target.columns).alias("t"))
    s = source.where(key_present(keys)).select(*keys, F.struct(*source.columns).alias("s"))
    return t.join(s, keys)


def changed_titles(target: DataFrame, source: DataFrame) -> DataFrame:
    """Pairs whose tracked columns differ null-aware, flagged under both change tests."""
    pairs = _pairs(target, source, TITLE_KEY)
    cols = changed_columns(TRACKED, null_safe=True)
    three_valued = changed_columns(TRACKED, null_safe=False)
    return pairs.select(
        "tconst",
        (F.size(three_valued) > 0).alias("changed"),
        F.lit(True).alias("changed_null_safe"),
        cols.alias("changed_columns"),
    ).where(F.size("changed_columns") > 0)


def reclassified_titles(target: DataFrame, source: DataFrame) -> DataFrame:
    """Pairs whose type or adult flag changed (NULL against a value counts)."""
    pairs = _pairs(target, source, TITLE_KEY)
    moved = differs(F.col("t.titleType"), F.col("s.titleType"), True) | differs(
        F.col("t.isAdult"), F.col("s.isAdult"), True
    )
    in_view = F.coalesce((F.col("t.titleType") == "movie") & ~F.col("t.isAdult"), F.lit(False))
    return pairs.where(moved).select(
        "tconst",
        F.col("t.titleType").alias("old_type"),
        F.col("s.titleType").alias("new_type"),
        F.col("t.isAdult").alias("old_adult"),
        F.col("s.isAdult").alias("new_adult"),
        in_view.alias("in_view_now"),
    )


def dropped_titles(target: DataFrame, source: DataFrame) -> DataFrame:
    """Production rows with a non-null id that the snapshot no longer holds."""
    present = target.where(key_present(TITLE_KEY))
    src = source.where(key_present(TITLE_KEY)).select("tconst")
    return present.join(src, "tconst", "left_anti").select("tconst", "titleType", "primaryTitle", "startYear")


def region_conflicts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Distinct (key, old region, new region) where a snapshot row changed a region."""
    pairs = _pairs(target, source, AKAS_KEY)
    return (
        pairs.where(differs(F.col("t.region"), F.col("s.region"), True))
        .select("titleId", "ordering", F.col("t.region").alias("old_region"), F.col("s.region").alias("new_region"))
        .distinct()
    )


def snapshot_changes(old: DataFrame, new: DataFrame, keys: list[str], compared: list[str]) -> DataFrame:
    """Per key whose distinct rows differ between two snapshots: added, dropped,
    ambiguous (several distinct rows on a side) or changed, with the changed columns.

    Each side is reduced to one sorted set of distinct rows per key (small: the versions
    of one key), then the two sides meet in one full outer join on the key.
    """
    columns = old.columns

    def versions(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(key_present(keys))
            .select(*keys, F.struct(*columns).alias("r"))
            .groupBy(*keys)
            .agg(F.array_sort(F.collect_set("r")).alias(name))
        )

    joined = versions(old, "o").join(versions(new, "n"), keys, "full_outer")
    single = (F.size("o") == 1) & (F.size("n") == 1)
    flags = [
        F.when(differs(F.col("o")[0][c], F.col("n")[0][c], True), F.lit(c)) for c in compared
    ]
    change = (
        F.when(F.col("o").isNull(), F.lit("added"))
        .when(F.col("n").isNull(), F.lit("dropped"))
        .when(~single, F.lit("ambiguous"))
        .otherwise(F.lit("changed"))
    )
    cols = F.when(change == "changed", F.filter(F.array(*flags), lambda x: x.isNotNull())).otherwise(
        F.array().cast("array<string>")
    )
    differ = F.col("o").isNull() | F.col("n").isNull() | ~(F.col("o") == F.col("n"))
    return joined.where(differ).select(*keys, change.alias("change"), cols.alias("changed_columns"))


def title_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    return snapshot_changes(old, new, TITLE_KEY, [f.name for f in TITLES.fields[1:]])


def akas_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    return snapshot_changes(old, new, AKAS_KEY, [f.name for f in AKAS.fields[2:]])


def version_runs(snapshots: list[tuple[str, DataFrame]]) -> DataFrame:
    """Versions of ids over consecutive snapshots, each run with valid_from / valid_to.

    Gaps-and-islands over the (small) list of snapshot positions per distinct row.
    """
    ids = [sid for sid, _ in snapshots]
    tagged = None
    for pos, (_, df) in enumerate(snapshots):
        part = df.where(key_present(TITLE_KEY)).distinct().withColumn("_pos", F.lit(pos))
        tagged = part if tagged is None else tagged.unionByName(part)
    cols = [f.name for f in TITLES.fields]
    w = Window.partitionBy(*cols).orderBy("_pos")
    runs = tagged.withColumn("_run", F.col("_pos") - F.row_number().over(w))
    grouped = runs.groupBy(*cols, "_run").agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last"))
    id_array = F.array(*[F.lit(i) for i in ids])
    valid_to = F.when(F.col("_last") + 1 < len(ids), F.element_at(id_array, (F.col("_last") + 2).cast("int")))
    return grouped.select(
        *cols,
        F.element_at(id_array, (F.col("_first") + 1).cast("int")).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
