"""Snapshot loads: which landed files a load reads, and what it makes of their lines.

A load selects current objects under `<snapshot>/<dataset>/` whose whole key matches the
dataset's file pattern, reads those gzip files as text, skips headers and empty lines,
binds fields by position, nulls the null tokens and types the values.  Lines that fail
their types are kept apart as rejects instead of failing the job.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.schemas import AKAS, DATASETS, FILE_PATTERNS, TITLES
from cinelake.sources import landing, tsv

DEFAULT_SNAPSHOT = "20260111"


def selected_files(objects: DataFrame, snapshot: str, dataset: str) -> DataFrame:
    """Current objects the load of `dataset` reads for `snapshot`: path, size_bytes."""
    return landing.select_files(objects, f"{snapshot}/{dataset}/", FILE_PATTERNS[dataset])


def snapshot_lines(spark: SparkSession, root: str, objects: DataFrame, snapshot: str,
                   dataset: str) -> DataFrame:
    """All lines (path, line_no, line) of the files a load selects.

    The selected keys are a file listing (one entry per file), the same metadata Spark's
    own file index lists on the driver.
    """
    keys = sorted(r.path for r in selected_files(objects, snapshot, dataset).select("path").collect())
    return tsv.read_lines(spark, root, keys)


class SnapshotLoad:
    """One snapshot's landed files of both datasets, read lazily from `root`."""

    def __init__(self, spark: SparkSession, root: str, events: DataFrame, snapshot: str = DEFAULT_SNAPSHOT):
        self.spark = spark
        self.root = root
        self.snapshot = snapshot
        self.objects = landing.inventory(events)
        self._lines: dict[str, DataFrame] = {}

    def files(self, dataset: str) -> DataFrame:
        return selected_files(self.objects, self.snapshot, dataset)

    def lines(self, dataset: str) -> DataFrame:
        if dataset not in self._lines:
            self._lines[dataset] = snapshot_lines(self.spark, self.root, self.objects, self.snapshot, dataset)
        return self._lines[dataset]

    def typed(self, dataset: str) -> DataFrame:
        return tsv.typed_rows(self.lines(dataset), DATASETS[dataset])

    def rows(self, dataset: str) -> DataFrame:
        return tsv.accepted(self.typed(dataset), DATASETS[dataset])

    def titles(self) -> DataFrame:
        return self.rows("title_basics")

    def akas(self) -> DataFrame:
        return self.rows("title_akas")

    def rejects(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            [tsv.rejects(self.typed(d), d) for d in DATASETS],
        )


def scan_raw_titles(load: SnapshotLoad) -> DataFrame:
    """The selected title files' data lines as positional text fields, nothing nulled."""
    return tsv.raw_rows(load.lines("title_basics"), TITLES)


def null_token_profile(load: SnapshotLoad) -> DataFrame:
    return tsv.null_token_profile(load.lines("title_basics"), TITLES, "title_basics").unionByName(
        tsv.null_token_profile(load.lines("title_akas"), AKAS, "title_akas")
    )


def ragged_row_profile(load: SnapshotLoad) -> DataFrame:
    return tsv.ragged_profile(load.lines("title_basics"), len(TITLES.fields), "title_basics").unionByName(
        tsv.ragged_profile(load.lines("title_akas"), len(AKAS.fields), "title_akas")
    )


def header_drift(load: SnapshotLoad) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [tsv.header_drift(load.files(d), load.lines(d), DATASETS[d], d) for d in DATASETS],
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejects per file and failing column, with the first rejected line number."""
    return rejects.groupBy("dataset", "path", "column").agg(
        F.count(F.lit(1)).alias("rejects"), F.min("line_no").alias("first_line_no")
    )


def dataset_files(objects: DataFrame, dataset: str) -> DataFrame:
    """Selected files of `dataset` across every snapshot: path, size_bytes, snapshot_id."""
    folder = F.get(F.split("path", "/"), F.lit(1))
    return objects.where(
        (folder == F.lit(dataset)) & landing.full_match("path", FILE_PATTERNS[dataset])
    ).select("path", "size_bytes", landing.snapshot_of("path").alias("snapshot_id"))


def reconciliation(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    """Per snapshot and dataset: files, lines, empty lines, accepted, rejected, distinct keys.

    Every selected file of every listed snapshot is read once; the typed columns and all
    counts come from that single pass.  lines = files + empty_lines + accepted + rejected
    holds whenever every file has its header line.
    """
    objects = landing.inventory(events)
    parts = []
    for dataset, schema in DATASETS.items():
        files = dataset_files(objects, dataset)
        keys = sorted(r.path for r in files.select("path").collect())
        lines = tsv.read_lines(spark, root, keys).select(landing.snapshot_of("path").alias("snapshot_id"), "line_no", "line")
        typed_all = tsv.with_typed_fields(lines, schema)
        key_cols = ["tconst"] if dataset == "title_basics" else ["titleId", "ordering"]
        key_ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_cols])
        key = F.struct(*key_cols) if len(key_cols) > 1 else F.col(key_cols[0])
        is_data = (F.col("line_no") > 1) & (F.length("line") > 0)
        ok = is_data & F.col("_reject").isNull()
        counted = typed_all.groupBy("snapshot_id").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when((F.col("line_no") > 1) & (F.length("line") == 0), 1)).alias("empty_lines"),
            F.count(F.when(ok, 1)).alias("accepted"),
            F.count(F.when(is_data & F.col("_reject").isNotNull(), 1)).alias("rejected"),
            F.count_distinct(F.when(ok & key_ok, key)).alias("distinct_keys"),
        )
        per_file = files.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("files"))
        parts.append(
            per_file.join(counted, "snapshot_id", "left").select(
                "snapshot_id",
                F.lit(dataset).alias("dataset"),
                "files",
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                  for c in ["lines", "empty_lines", "accepted", "rejected", "distinct_keys"]],
            )
        )
    return reduce(DataFrame.unionByName, parts)
