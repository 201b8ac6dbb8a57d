"""Column-level helpers built only from Spark's built-in functions."""

from cinelake.functions.text import (
    contains_ci,
    contains_pattern,
    like_term,
    matches_any,
    normalise_term,
    split_trimmed,
)
from cinelake.functions.numbers import bucket, round_half_away

__all__ = [
    "bucket",
    "contains_ci",
    "contains_pattern",
    "like_term",
    "matches_any",
    "normalise_term",
    "round_half_away",
    "split_trimmed",
]
