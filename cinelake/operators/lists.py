"""Operators over delimited lists held in a string column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import split_trimmed


def explode_list(df: DataFrame, col: str, alias: str, sep: str = ",",
                 distinct_per_row: bool = False) -> DataFrame:
    """One row per piece of a delimited list (pieces trimmed; NULL lists give no row)."""
    pieces = split_trimmed(col, sep)
    if distinct_per_row:
        pieces = F.array_distinct(pieces)
    return df.select("*", F.explode(pieces).alias(alias))


def distinct_list(col: str, sep: str = ", ", empty: str | None = None) -> Column:
    """Aggregate: a group's distinct non-null values, sorted by code point and joined.

    A group without values gives `empty` (NULL by default).
    """
    values = F.array_sort(F.collect_set(F.col(col)))
    joined = F.array_join(values, sep)
    return F.when(F.size(values) > 0, joined).otherwise(F.lit(empty))
