"""Landed gzip tab-separated snapshot files: reading, splitting, typing and profiling.

Files are read with Spark's text source.  Gzip cannot be split, so every file is read
whole, in order, by one task; line numbers are therefore assigned in a single pass per
partition (no shuffle).  Splitting, null tokens and type checks are built-in column
expressions, so the typed load runs inside whole-stage code generation.
"""

import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from cinelake.schemas import NULL_TOKENS

LINES_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

# Ship this module's functions to executors by value, so Python workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TRUE = ["1", "true", "t", "yes", "y"]
_FALSE = ["0", "false", "f", "no", "n"]
_INTEGER = r"\A[+-]?[0-9]+\z"


def _number_lines(batches):
    """Number each file's lines from 1, in read order, within one partition."""
    seen: dict[str, int] = {}
    for batch in batches:
        names = batch["file"].dictionary_encode()
        files, file = names.dictionary.to_pylist(), names.indices.to_numpy()
        counts = np.bincount(file, minlength=len(files))
        # Where the lines of each file begin once they are put together, less those read before.
        first = np.cumsum(counts) - counts - np.array([seen.get(f, 0) for f in files], np.int64)
        line_no = np.empty(len(file), np.int64)
        line_no[np.argsort(file, kind="stable")] = np.arange(1, len(file) + 1) - np.repeat(first, counts)
        for f, n in zip(files, counts.tolist()):
            seen[f] = seen.get(f, 0) + n
        yield pa.RecordBatch.from_arrays([batch["file"], pa.array(line_no), batch["line"]], ["file", "line_no", "line"])


def read_lines(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The lines of landed gzip files `root/<key>` as (path, line_no, line).

    `keys` is the file listing a load selected (metadata, not data).  path is the key
    relative to root; line_no counts from 1 and includes header and empty lines.
    """
    if not keys:
        return spark.createDataFrame([], LINES_SCHEMA)
    base = root.rstrip("/")
    raw = spark.read.option("lineSep", "\n").text([f"{base}/{k}" for k in keys])
    with_file = raw.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    numbered = with_file.mapInArrow(
        _number_lines, "file string, line_no long, line string"
    )
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", base)
    prefix = "^.*?" + re.escape(root_path.lstrip("/")) + "/"
    # Spark gives file names as URLs, in which spaces and percent signs are encoded.
    decoded = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    file = F.when(F.contains("file", F.lit("%")), decoded).otherwise(F.col("file"))
    return numbered.select(F.regexp_replace(file, prefix, "").alias("path"), "line_no", "line")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry a record: not a file's first (header) line and not empty."""
    return lines.where((F.col("line_no") > 1) & (F.length("line") > 0))


def fields(line: Column | str, n: int) -> list[Column]:
    """The first n tab-separated fields of a line; missing fields are NULL."""
    parts = F.split(F.col(line) if isinstance(line, str) else line, "\t", -1)
    return [F.get(parts, i) for i in range(n)]


def field_count(line: str = "line") -> Column:
    """Number of tab characters plus one."""
    return F.size(F.split(F.col(line), "\t", -1))


def raw_rows(lines: DataFrame, schema: StructType) -> DataFrame:
    """Data lines split by position into the schema's columns, all as text, untouched."""
    cols = fields("line", len(schema.fields))
    return data_lines(lines).select(
        "path", "line_no", *[c.alias(f.name) for c, f in zip(cols, schema.fields)]
    )


def nullify(value: Column, tokens: list[str] = NULL_TOKENS) -> Column:
    """NULL when the value is exactly one of the null tokens."""
    return F.when(~value.isin(tokens), value)


def _typed(value: Column, dtype) -> Column:
    if isinstance(dtype, BooleanType):
        low = F.lower(value)
        return F.when(low.isin(_TRUE), F.lit(True)).when(low.isin(_FALSE), F.lit(False))
    if isinstance(dtype, LongType):
        return F.when(value.rlike(_INTEGER), value.try_cast("long"))
    return value


def with_typed_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """`lines` with the schema's columns, typed, and `_reject`, the first one failing its type.

    Each step is a select of its own.  As one expression, all of them would be computed
    again wherever a later step names them, for every line.
    """
    given = lines.columns
    parts = lines.select("*", F.split("line", "\t", -1).alias("_parts"))
    values = parts.select(*given, *[nullify(F.get("_parts", i)).alias(f.name) for i, f in enumerate(schema.fields)])
    checked = {f.name: f"_typed_{f.name}" for f in schema.fields if not isinstance(f.dataType, StringType)}
    typed = values.select(
        "*", *[_typed(F.col(c), schema[c].dataType).cast(schema[c].dataType).alias(t) for c, t in checked.items()]
    )
    failures = [F.when(F.col(c).isNotNull() & F.col(t).isNull(), F.lit(c)) for c, t in checked.items()]
    return typed.select(
        *given,
        *[F.col(checked.get(c, c)).alias(c) for c in schema.names],
        F.coalesce(*failures, F.lit(None).cast("string")).alias("_reject"),
    )


def typed_rows(lines: DataFrame, schema: StructType) -> DataFrame:
    """Data lines typed by position, keeping path, line_no and the line text.

    A field equal to a null token is NULL; a non-null field that does not parse makes the
    whole line a reject, named in `_reject` by its first failing column.  Accepted rows
    have `_reject` NULL.  Loaded rows and rejects come from this one pass over the text.
    """
    return with_typed_fields(data_lines(lines).select("path", "line_no", "line"), schema)


def accepted(typed: DataFrame, schema: StructType) -> DataFrame:
    """The rows a load keeps, in the schema's columns."""
    return typed.where(F.col("_reject").isNull()).select(*[f.name for f in schema.fields])


def rejects(typed: DataFrame, dataset: str) -> DataFrame:
    """Rejected lines verbatim, with the first column that failed its type."""
    return typed.where(F.col("_reject").isNotNull()).select(
        F.lit(dataset).alias("dataset"), "path", "line_no", "line", F.col("_reject").alias("column")
    )


def null_token_profile(lines: DataFrame, schema: StructType, dataset: str) -> DataFrame:
    """Per column and null spelling ('\\N', 'NULL', 'empty', 'missing'): lines having it."""
    data = data_lines(lines)
    parts = F.split(F.col("line"), "\t", -1)
    tokens = []
    for i, f in enumerate(schema.fields):
        v = F.get(parts, i)
        token = (
            F.when(v.isNull(), F.lit("missing"))
            .when(v == "\\N", F.lit("\\N"))
            .when(v == "NULL", F.lit("NULL"))
            .when(v == "", F.lit("empty"))
        )
        tokens.append(F.struct(F.lit(f.name).alias("column"), token.alias("token")))
    exploded = data.select(F.explode(F.array(*tokens)).alias("t")).where(F.col("t.token").isNotNull())
    return exploded.groupBy(
        F.lit(dataset).alias("dataset"), F.col("t.column").alias("column"), F.col("t.token").alias("token")
    ).agg(F.count(F.lit(1)).alias("lines"))


def ragged_profile(lines: DataFrame, expected: int, dataset: str) -> DataFrame:
    """Files with lines of the wrong field count: lines, short_lines, long_lines."""
    n = field_count("line")
    out = data_lines(lines).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(n < expected, 1)).alias("short_lines"),
        F.count(F.when(n > expected, 1)).alias("long_lines"),
    )
    return out.where((F.col("short_lines") + F.col("long_lines")) > 0).select(
        F.lit(dataset).alias("dataset"), "path", "lines", "short_lines", "long_lines"
    )


def header_drift(files: DataFrame, lines: DataFrame, schema: StructType, dataset: str) -> DataFrame:
    """Selected files whose first line is not the schema's column names joined by tabs.

    `files` lists the selected keys (column path); a file without lines reports NULL.
    """
    expected = "\t".join(f.name for f in schema.fields)
    first = lines.where(F.col("line_no") == 1).select("path", F.col("line").alias("header"))
    joined = files.select("path").join(first, "path", "left")
    return joined.where(F.col("header").isNull() | (F.col("header") != F.lit(expected))).select(
        F.lit(dataset).alias("dataset"), "path", "header"
    )
