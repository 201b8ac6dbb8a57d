"""Per-request figures on made-up requests with odd filters."""

import datetime as dt

from cinelake.plans.movies import clean_movies
from cinelake.plans.requests import genre_set_matches, request_kpis, request_search_hits
from tests.rows import akas, titles

SCHEMA = ("request_id long, session_id string, requested_at timestamp, received_at timestamp, "
          "min_year int, max_year int, genres array<string>, search_term string")


def test_years_in_reverse_match_nothing(spark):
    at = dt.datetime(2026, 1, 4)
    years = [(2010, 2000), (2000, 2010), (2001, 2001), (2011, 2010)]
    rows = [(i, "s", at, at, lo, hi, [], "a") for i, (lo, hi) in enumerate(years)]
    view, requests = clean_movies(titles(spark), akas(spark)), spark.createDataFrame(rows, SCHEMA)
    found = {r.request_id: (r.total, r.newest) for r in request_kpis(view, requests).collect()}
    assert found[0] == found[3] == found[2] == (0, None) and found[1] == (4, 2010)
    assert {r.request_id: r.matches for r in request_search_hits(view, requests).collect()} == {0: 0, 1: 2, 2: 0, 3: 0}


def test_genre_sets_only_meet_strings_of_their_own_key(spark):
    strings = spark.createDataFrame([("night", "drama"), ("night", "comedy"), ("day", "drama,war"), ("day", "")], "term string, g string")
    sets = spark.createDataFrame([("night", ["dra", "med"]), ("night", ["war"]), ("day", ["ar", "dra"]), ("dusk", ["dra"])], "term string, terms array<string>")
    found = sorted((r.term, *r.terms, r.g) for r in genre_set_matches(strings, sets, ["term"]).collect())
    assert found == [("day", "ar", "dra", "drama,war"), ("night", "dra", "med", "comedy"), ("night", "dra", "med", "drama")]
