"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(value: Column | str, width: int = 10) -> Column:
    """Lower edge of a fixed-width bin: floor(value / width) * width, as a long."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.floor(v / F.lit(width)) * F.lit(width)).cast("long")


def round_half_away(value: Column | str) -> Column:
    """Round to a whole number, halves away from zero, as a long."""
    v = F.col(value) if isinstance(value, str) else value
    return F.round(v, 0).cast("long")
