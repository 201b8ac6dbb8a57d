"""Cache replay against a sequential replay on made-up requests with edge cases."""

import datetime as dt
import random
from collections import Counter

from cinelake.plans.requests import cache_hit_rate, cache_hit_rate_by_panel

SCHEMA = ("request_id long, session_id string, requested_at timestamp, received_at timestamp, "
          "min_year int, max_year int, genres array<string>, search_term string")


def _hits(rows, ttl=600):
    """(row, panel hit, table hit) of every distinct request, in order."""
    rows = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[2], r[0]))
    panel, table = {}, {}
    for r in rows:
        t = r[2].timestamp()
        pk = (r[4], r[5], tuple(r[6]))
        tk = pk + (r[7] or "",)
        ph = pk in panel and t - panel[pk] < ttl
        th = tk in table and t - table[tk] < ttl
        if not ph:
            panel[pk] = t
        if not th:
            table[tk] = t
        yield r, ph, th


def _daily(rows):
    out = {}
    for r, ph, th in _hits(rows):
        d = out.setdefault(r[2].date(), [0, 0, 0])
        d[0] += 1
        d[1] += ph
        d[2] += th
    return {k: (a, b, c, b / a) for k, (a, b, c) in out.items()}


def _requests():
    base = dt.datetime(2026, 1, 4, 23, 50, tzinfo=dt.timezone.utc)
    rng = random.Random(3)
    rows = []
    for i in range(400):
        at = base + dt.timedelta(seconds=rng.choice([0, 1, 599, 600, 601]) + rng.randrange(0, 7200))
        genres = rng.choice([[], ["Drama"], ["Drama", "Action"], ["Action", "Drama"]])
        term = rng.choice([None, "", "meridian", "Meridian"])
        rows.append((i, f"s{i % 7}", at, at, 1990, 2026, genres, term))
    # Made-up edge cases: equal times, an exact 600-second gap, and a redelivered row.
    t0 = dt.datetime(2026, 1, 5, 12, 0, tzinfo=dt.timezone.utc)
    rows += [(1000, "x", t0, t0, 1890, 1900, [], None), (1001, "x", t0, t0, 1890, 1900, [], ""),
             (1002, "x", t0 + dt.timedelta(seconds=600), t0, 1890, 1900, [], None),
             (1002, "x", t0 + dt.timedelta(seconds=600), t0, 1890, 1900, [], None)]
    # Ids at both ends of their range.
    rows += [(i, "x", t0, t0, 1990, 1991, [], None) for i in (-(2**63), -5, 2**61 + 1, 2**63 - 1)]
    return rows


def test_cache_replay_matches_sequential(spark):
    rows = _requests()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.day: (r.requests, r.panel_hits, r.table_hits, r.panel_hit_ratio) for r in cache_hit_rate(df).collect()}
    assert got == _daily(rows)


def test_hit_rates_by_panel_match_sequential(spark):
    rows = _requests()
    found = list(_hits(rows))
    filters = Counter((r[4], r[5], tuple(r[6])) for r, _, _ in found)
    want = {}
    for key, n in filters.items():
        hits = [sum(x) for x in zip(*((p, t) for r, p, t in found if (r[4], r[5], tuple(r[6])) == key))]
        for panel in ("kpi", "trend", "runtime", "genres", "regions", "titles"):
            row = want.setdefault((panel, 10 ** (len(str(n)) - 1)), [0, 0, 0])
            for i, x in enumerate((1, n, hits[panel == "titles"])):
                row[i] += x
    got = cache_hit_rate_by_panel(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.panel, r.popularity): [r.filters, r.requests, r.hits] for r in got} == want
    assert all(r.hit_ratio == r.hits / r.requests for r in got)
