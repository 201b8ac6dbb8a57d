"""The dashboard filter and the row predicates the view and its queries share."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import matches_any
from cinelake.schemas import DEFAULT_YEARS


def is_public_movie(type_col: str = "titleType", adult_col: str = "isAdult") -> Column:
    """Exactly type 'movie' and not adult; a NULL in either drops the row."""
    return (F.col(type_col) == F.lit("movie")) & ~F.col(adult_col)


def is_known(col: str, placeholder: str) -> Column:
    """The whole value is neither NULL nor the placeholder."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(placeholder))


def runtime_in_range(col: str = "runtime_mins", lo: int = 0, hi: int = 300) -> Column:
    """Above lo and at most hi; NULL fails."""
    return (F.col(col) > F.lit(lo)) & (F.col(col) <= F.lit(hi))


@dataclass(frozen=True)
class MovieFilter:
    """The dashboard's filter: an inclusive release-year range and optional genre terms.

    A row passes when its year lies in the range (NULL fails) and, when terms are given,
    its genres contain at least one term as a case-insensitive substring.
    """

    lo: int = DEFAULT_YEARS[0]
    hi: int = DEFAULT_YEARS[1]
    genres: tuple[str, ...] = field(default_factory=tuple)

    def condition(self, year_col: str = "release_year", genres_col: str = "genres") -> Column:
        years = F.col(year_col).between(F.lit(self.lo), F.lit(self.hi))
        return years & matches_any(genres_col, list(self.genres))

    def apply(self, view: DataFrame) -> DataFrame:
        return view.where(self.condition())
