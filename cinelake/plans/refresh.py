"""The scheduled refresh: stage a snapshot, upsert titles, insert new alternate titles.

Production and staging tables live in a Warehouse.  A refresh writes new versions of both
production tables and then makes them current by one commit, so no reader ever sees only one
of them refreshed.  The warehouse's journal records what a refresh has begun and written.  A
refresh that stopped is run again, takes over what the stopped run had finished, and ends as
if it had never stopped.  Counts are gathered with DataFrame.observe during the writes
themselves, so reporting costs no extra pass.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from cinelake.operators.merge import (
    classify,
    key_present,
    new_rows,
    require_unique_keys,
    upsert_rows,
)
from cinelake.plans.ingest import SnapshotLoad
from cinelake.plans.maintenance import publish_clean_movies
from cinelake.schemas import AKAS_KEY, DATASETS, TITLE_KEY, TITLES, TRACKED
from cinelake.sources.warehouse import Stored, Warehouse

STAGING = {"title_basics": "stg_title_basics", "title_akas": "stg_title_akas"}
REJECTED = {"title_basics": "rejected_title_basics", "title_akas": "rejected_title_akas"}
REJECTS = StructType(
    [StructField(c, LongType() if c == "line_no" else StringType()) for c in ["dataset", "path", "line_no", "line", "column"]]
)


@dataclass
class MergeCounts:
    rows_before: int = 0
    inserted: int = 0
    updated: int = 0
    rows_after: int = 0


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Loaded(NamedTuple):
    """One dataset of a snapshot as written, not yet in the staging tables."""

    accepted: Stored
    rejected: Stored
    n_rows: int
    n_rejected: int
    n_files: int


def write_load(wh: Warehouse, load: SnapshotLoad, dataset: str) -> Loaded:
    """Write a snapshot's accepted rows and its rejected lines from one pass over its files."""
    schema = DATASETS[dataset]
    bad = F.col("_reject").isNotNull()
    obs = Observation(f"load_{dataset}")
    typed = load.typed(dataset).observe(
        obs, F.count_if(~bad).alias("rows"), F.count_if(bad).alias("rejected")
    )
    origin = {"dataset": F.lit(dataset), "column": F.col("_reject")} | {c: F.col(c) for c in ("path", "line_no", "line")}
    location = wh.new_location(STAGING[dataset])
    typed.select(
        *schema.names, *(F.when(bad, origin[c]).alias(c) for c in REJECTS.names), bad.alias("rejected")
    ).write.partitionBy("rejected").parquet(location)
    counts = obs.get
    sides = []
    for name, side, n, columns in (
        (STAGING[dataset], "false", counts["rows"], schema),
        (REJECTED[dataset], "true", counts["rejected"], REJECTS),
    ):
        # A side without rows has no folder.
        empty = wh.spark.createDataFrame([], columns)
        sides.append(Stored.of(f"{location}/rejected={side}", columns) if n else wh.store(name, empty))
    return Loaded(*sides, int(counts["rows"]), int(counts["rejected"]), int(load.files(dataset).count()))


def commit_loads(wh: Warehouse, loads: dict[str, Loaded]) -> None:
    """Replace the staging and rejects tables of these datasets, all at once."""
    wh.commit({STAGING[d]: x.accepted for d, x in loads.items()} | {REJECTED[d]: x.rejected for d, x in loads.items()})


def stage(wh: Warehouse, load: SnapshotLoad, dataset: str) -> tuple[int, int, int]:
    """Replace a dataset's staging and rejects tables by one snapshot's: (rows, rejected, files).

    Both are rewritten whole on every run, so a rerun never doubles them and no load
    history keeps a file from being read again.
    """
    loaded = write_load(wh, load, dataset)
    commit_loads(wh, {dataset: loaded})
    return loaded.n_rows, loaded.n_rejected, loaded.n_files


def _upserted(wh: Warehouse, source: DataFrame, null_safe: bool, table: str) -> tuple[Stored, MergeCounts]:
    """Write the next version of the titles table."""
    target = wh.table(table)
    classified = classify(target, source, TITLE_KEY, TRACKED, null_safe)
    obs = Observation(f"upsert_{table}")
    observed = classified.observe(
        obs,
        F.count(F.when(F.col("t").isNotNull(), 1)).alias("rows_before"),
        F.count(F.when(F.col("_class") == "insert", 1)).alias("inserted"),
        F.count(F.when(F.col("_class") == "update", 1)).alias("updated"),
        F.count(F.lit(1)).alias("rows_after"),
    )
    stored = wh.store(table, upsert_rows(observed, target.columns, TRACKED))
    return stored, MergeCounts(**{k: int(v) for k, v in obs.get.items()})


def _with_new_akas(wh: Warehouse, source: DataFrame, table: str) -> tuple[Stored, MergeCounts]:
    """Write the next version of the akas table."""
    target = wh.table(table)
    added = new_rows(target, source, AKAS_KEY).select(*target.columns)
    obs_new, obs_old = Observation(f"akas_new_{table}"), Observation(f"akas_old_{table}")
    merged = target.observe(obs_old, F.count(F.lit(1)).alias("n")).unionByName(
        added.observe(obs_new, F.count(F.lit(1)).alias("n"))
    )
    stored = wh.store(table, merged)
    before, inserted = int(obs_old.get["n"]), int(obs_new.get["n"])
    return stored, MergeCounts(before, inserted, 0, before + inserted)


def _read_once(wh: Warehouse, source: DataFrame, table: str) -> DataFrame:
    """The rows to merge into `table`, stored first: a merge reads them two or three times.

    Landed files are compressed text, which each of these readings would parse again.
    """
    return wh.read(wh.store(f"merged_into_{table}", source))


def upsert_titles(wh: Warehouse, source: DataFrame, null_safe: bool = False,
                  table: str = "title_basics") -> MergeCounts:
    """Write the upserted titles table; fails before writing it on a repeated source id."""
    source = _read_once(wh, source, table)
    require_unique_keys(source, TITLE_KEY)
    stored, counts = _upserted(wh, source, null_safe, table)
    wh.commit({table: stored})
    return counts


def insert_new_akas(wh: Warehouse, source: DataFrame, table: str = "title_akas") -> MergeCounts:
    """Write the akas table with the source's new-key rows appended."""
    stored, counts = _with_new_akas(wh, _read_once(wh, source, table), table)
    wh.commit({table: stored})
    return counts


REFRESH_SCHEMA = StructType(
    [StructField("dataset", StringType())]
    + [StructField(c, LongType()) for c in ["staged", "rejected", "inserted", "updated", "rows_before", "rows_after"]]
)


def _production(wh: Warehouse) -> dict[str, str]:
    """The folders of both production tables."""
    tables = wh.state()["tables"]
    return {d: tables[d][0] for d in DATASETS}


def _note(wh: Warehouse, snapshot: str, **notes) -> None:
    entry = {"begun": snapshot, "production": _production(wh), **notes}
    wh.journal.append(entry, wh.journal.last())


def unfinished_refresh(wh: Warehouse) -> tuple[str | None, dict[str, tuple[Stored, MergeCounts]]]:
    """The snapshot whose refresh was begun last and not finished, and what it has written.

    Only what was written on top of today's production tables counts.
    """
    snapshot, written = None, {}
    now = None
    for number in range(wh.journal.last(), 0, -1):
        entry = wh.journal[number]
        if "refresh" in entry or "restores" in entry:
            break
        if "begun" in entry and snapshot in (None, entry["begun"]):
            snapshot = entry["begun"]
            now = now or _production(wh)
            if "table" in entry and entry["production"] == now:
                written.setdefault(entry["table"], (Stored(*entry["stored"]), MergeCounts(**entry["counts"])))
    return snapshot, written


def weekly_refresh(spark: SparkSession, wh: Warehouse, load: SnapshotLoad) -> DataFrame:
    """Reload staging from one snapshot, upsert titles, insert new akas; report counts.

    Each landed file is read once.  A repeated non-null title id in the snapshot fails the
    run before any table changes.  A dataset with no selected files stages nothing and
    leaves production as it is.  A missing landing folder is an error.  If an earlier run
    for the snapshot stopped, this one finishes it.
    """
    if not path_exists(spark, load.root):
        raise FileNotFoundError(load.root)
    loads = {d: write_load(wh, load, d) for d in DATASETS}
    require_unique_keys(wh.read(loads["title_basics"].accepted), TITLE_KEY)
    commit_loads(wh, loads)
    stopped, written = unfinished_refresh(wh)
    if stopped != load.snapshot:
        written = {}
        _note(wh, load.snapshot)
    steps = {
        "title_basics": lambda source: _upserted(wh, source, False, "title_basics"),
        "title_akas": lambda source: _with_new_akas(wh, source, "title_akas"),
    }
    changed = {}
    for dataset, step in steps.items():
        if loads[dataset].n_files and dataset not in written:
            stored, counts = written[dataset] = step(wh.table(STAGING[dataset]))
            _note(wh, load.snapshot, table=dataset, stored=stored, counts=asdict(counts))
        if dataset in written:
            changed[dataset] = written[dataset][0]
        else:
            n = wh.table(dataset).count()
            written[dataset] = None, MergeCounts(n, 0, 0, n)
    counts = {d: asdict(written[d][1]) for d in DATASETS}
    wh.commit(changed, refresh=load.snapshot, counts=counts)
    rows = [
        (d, x.n_rows, x.n_rejected, *(counts[d][c] for c in ("inserted", "updated", "rows_before", "rows_after")))
        for d, x in loads.items()
    ]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def set_up(spark: SparkSession, wh: Warehouse, load: SnapshotLoad) -> DataFrame:
    """Set a warehouse up from nothing and fill it from one snapshot; return the clean view.

    Staging and production tables are created empty, replacing tables of these names
    whatever their columns, the clean view is published over them, and the refresh runs.
    """
    for dataset, schema in DATASETS.items():
        for table in (STAGING[dataset], dataset):
            wh.create(table, schema, replace=True)
    publish_clean_movies(wh)
    weekly_refresh(spark, wh, load)
    return wh.table("clean_movies")


def finish_refresh(spark: SparkSession, wh: Warehouse, load_for: Callable[[str], SnapshotLoad]) -> str | None:
    """Finish the refresh that stopped last, if any, and return its snapshot; else change nothing."""
    snapshot, _ = unfinished_refresh(wh)
    if snapshot:
        weekly_refresh(spark, wh, load_for(snapshot))
    return snapshot


def applied_refreshes(wh: Warehouse) -> Iterator[tuple[int, dict]]:
    """(number, commit) of the refreshes that production holds, newest first.

    Refreshes that a rollback undid are left out.
    """
    number = wh.last_commit()
    while number:
        entry = wh.journal[number]
        if "refresh" in entry:
            yield number, entry
        number = entry.get("restores", number - 1)
        while number and "tables" not in wh.journal[number]:
            number -= 1


def roll_back(wh: Warehouse, snapshot: str) -> None:
    """Restore both production tables to what they were before a snapshot's refresh.

    Later refreshes are undone too.  Nothing is computed again: one commit names the kept
    versions.  It is an error, and nothing changes, if production doesn't hold that refresh
    or a version that is needed is gone.
    """
    number = next((n for n, commit in applied_refreshes(wh) if commit["refresh"] == snapshot), None)
    if number is None:
        raise LookupError(f"production holds no refresh from snapshot {snapshot}")
    before = number - 1
    while "tables" not in wh.journal[before]:
        before -= 1
    kept = {d: Stored(*wh.state(before)["tables"][d]) for d in DATASETS}
    gone = [stored.path for stored in kept.values() if not path_exists(wh.spark, stored.path)]
    if gone:
        raise LookupError(f"these versions are gone: {', '.join(gone)}")
    wh.commit(kept, restores=before)


def replay_history(wh: Warehouse, loads: list[SnapshotLoad], table: str = "title_basics") -> DataFrame:
    """Fold every snapshot's titles into the table in ascending snapshot order.

    Each state is written before the next merge reads it, so each step depends only on
    the stored previous state (lineage stays one step long).
    """
    for load in sorted(loads, key=lambda x: x.snapshot):
        upsert_titles(wh, load.titles(), table=table)
    return wh.table(table)


HISTORY_COLUMNS = [f.name for f in TITLES.fields]


def merge_history(history: DataFrame, snapshot: DataFrame, snapshot_id: str) -> DataFrame:
    """Close open versions missing from a snapshot and open versions new in it.

    A version is an id with one value of all nine columns (NULL equal to NULL).
    """
    rows = snapshot.where(key_present(TITLE_KEY)).select(*HISTORY_COLUMNS).distinct()
    is_open = F.col("valid_to").isNull()
    open_v = history.where(is_open)
    closed_v = history.where(~is_open)

    def same(a: DataFrame, b: DataFrame):
        return [a[c].eqNullSafe(b[c]) for c in HISTORY_COLUMNS]

    keep = open_v.join(rows, same(open_v, rows), "left_semi")
    close = open_v.join(rows, same(open_v, rows), "left_anti").select(
        *HISTORY_COLUMNS, "valid_from", F.lit(snapshot_id).alias("valid_to"), F.lit(False).alias("is_current")
    )
    opened = rows.join(open_v, same(rows, open_v), "left_anti").select(
        *HISTORY_COLUMNS,
        F.lit(snapshot_id).alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return closed_v.unionByName(close).unionByName(keep).unionByName(opened)


HISTORY_SCHEMA = StructType(
    list(TITLES.fields)
    + [
        StructField("valid_from", StringType()),
        StructField("valid_to", StringType()),
        StructField("is_current", BooleanType()),
    ]
)


def title_versions(spark: SparkSession, wh: Warehouse, loads: list[SnapshotLoad],
                   table: str = "title_history") -> DataFrame:
    """Merge each snapshot that is newer than the history into it, in ascending order."""
    if not wh.exists(table):
        wh.create(table, HISTORY_SCHEMA)
    latest = F.greatest(F.max("valid_from"), F.max("valid_to"))
    merged = wh.table(table).agg(latest).first()[0] or ""
    for load in sorted(loads, key=lambda x: x.snapshot):
        if load.snapshot > merged:
            wh.write(table, merge_history(wh.table(table), load.titles(), load.snapshot))
    return wh.table(table)
