"""Title searches through alternate titles, against a plain search of every text."""

import datetime as dt
import re

from cinelake.plans.search import aka_search_gain
from cinelake.schemas import AKAS
from tests.rows import AKA_ROWS, TITLE_ROWS, titles

SCHEMA = ("request_id long, session_id string, requested_at timestamp, received_at timestamp, "
          "min_year int, max_year int, genres array<string>, search_term string")
TERMS = [None, "", "a", "A", "alph", "ALPHA", " Padded", "e", "zz", "%", "_", "______", "%_%a", "a%a", "50%", "\\", "lph_", "eps", "zzzz", "%" * 3, "_" * 40, "beta_5", "é", "É x"]
# Made-up alternate titles: one with an accent, one without text, and a repeated row.
MORE = [("tt7", 5, "CAFÉ X noir", "FR", None, None, None, False), ("tt7", 6, None, "FR", None, None, None, False)]


def _matches(text, term):
    pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in term.lower())
    return text is not None and re.search(pattern, text.lower(), re.DOTALL) is not None


def test_hits_equal_a_plain_search(spark):
    at = dt.datetime(2026, 1, 4)
    rows = [(i, "s", at, at, 2000, 2001, [], t) for i, t in enumerate([*TERMS, "a", "a"])]
    others = AKA_ROWS + MORE + MORE[:1]
    requests = spark.createDataFrame(rows + rows[-1:], SCHEMA)
    got = {r.search_term: tuple(r)[1:] for r in aka_search_gain(titles(spark), spark.createDataFrame(others, AKAS), requests).collect()}
    movies = {r[0]: r[2] for r in TITLE_ROWS if r[0] and r[1] == "movie" and r[4] is False}
    want = {}
    for term in filter(None, TERMS):
        own = {i for i, t in movies.items() if _matches(t, term)}
        more = {r[0] for r in others if r[0] in movies and _matches(r[2], term)} - own
        want[term] = (sum(r[-1] == term for r in rows), len(own), len(more))
    assert got == want and want["É x"][2] == 1
    none = aka_search_gain(titles(spark), spark.createDataFrame([], AKAS), requests.where("false"))
    assert none.count() == 0
