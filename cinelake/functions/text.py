"""String predicates and list splitting as Spark column expressions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_term(term: Column | str) -> Column:
    """A LIKE pattern '%term%' for a lower-cased term.

    '%' and '_' in the term stay wildcards; a backslash is an ordinary character, so it is
    doubled to survive LIKE's default escape character.
    """
    t = F.lit(term) if isinstance(term, str) else term
    escaped = F.replace(F.lower(t), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def contains_pattern(text: Column | str, term: Column | str) -> Column:
    """Case-insensitive '%term%' match: both sides lower-cased by Unicode rules."""
    return F.like(F.lower(_col(text)), like_term(term))


def contains_ci(text: Column | str, term: Column | str) -> Column:
    """Literal substring test ignoring case (no wildcards)."""
    t = F.lit(term) if isinstance(term, str) else term
    return F.lower(_col(text)).contains(F.lower(t))


def matches_any(text: Column | str, terms: list[str] | tuple[str, ...]) -> Column:
    """True when text contains at least one term, ignoring case; no terms means True.

    NULL text fails once any term is given (the comparison is NULL, which a filter drops).
    """
    if not terms:
        return F.lit(True)
    return reduce(or_, [contains_ci(text, t) for t in terms])


def split_trimmed(text: Column | str, sep: str = ",") -> Column:
    """Split a delimited list and trim spaces from each piece; empty pieces are kept."""
    pattern = "\\Q" + sep + "\\E"
    return F.transform(F.split(_col(text), pattern, -1), lambda x: F.trim(x))


def normalise_term(term: Column | str) -> Column:
    """A search term without surrounding spaces, lower-cased; empty becomes NULL."""
    t = F.lower(F.trim(_col(term)))
    return F.when(t != "", t)
