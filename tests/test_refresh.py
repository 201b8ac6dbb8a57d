"""Refreshes over made-up landed files: stops, restarts, rollbacks, and what readers see."""

import gzip
import os
import uuid
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cinelake.operators.merge import DuplicateKeyError
from cinelake.plans import refresh
from cinelake.plans.ingest import SnapshotLoad
from cinelake.plans.sync import column_drift, sync_snapshot
from cinelake.schemas import AKAS, TITLES
from cinelake.sources.warehouse import Warehouse
from cinelake.streaming.refresh import applied, marker_stream, refresh_on_arrival
from tests.rows import akas, titles

HEADS = {"title_basics": "\t".join(TITLES.names), "title_akas": "\t".join(AKAS.names)}
# Made-up snapshot lines, malformed ones among them.
LINES = {
    ("20260104", "title_basics"): [
        "tt1\tmovie\tAlpha\tAlpha\t0\t2001\t\\N\t100\tDrama",
        "tt60\tmovie\tNew\tNew\t0\t2020\t\\N\t95\tDrama",
        "\\N\tmovie\tNo id\tNo id\t0\t2020\t\\N\t95\tDrama",
        "tt61\tmovie\tBad\tBad\t0\tsoon\t\\N\t95\tDrama",
        "",
        "tt62\tmovie\tReturn\tReturn\t0\t2020\t\\N\t120\r",
    ],
    ("20260104", "title_akas"): ["tt1\t9\tAlfa\tIT", "tt60\t1\tNew\tUS", "\\N\t1\tNo id\tUS", "tt1\tx\tBad\tUS"],
    ("20260111", "title_basics"): ["tt60\tmovie\tNewer\tNew\t0\t2020\t\\N\t95\tDrama", "tt3\tmovie\tGone\tBeta\t0\t1995"],
    ("20260111", "title_akas"): ["tt60\t2\tNeu\tDE", "tt60\t1\tChanged\tFR"],
}


@pytest.fixture()
def landed(spark, scratch):
    """(load_for, landing root) of the lines above as gzip files with their notifications."""
    root, events = f"{scratch}/landing", []
    for (snapshot, dataset), lines in LINES.items():
        key = f"{snapshot}/{dataset}/p0/{dataset.replace('_', '.')}.tsv.gz"
        os.makedirs(os.path.dirname(f"{root}/{key}"))
        with gzip.open(f"{root}/{key}", "wb") as f:
            f.write("".join(x + "\n" for x in [HEADS[dataset], *lines]).encode())
        os.makedirs(f"{root}/{snapshot}/_ready", exist_ok=True)
        with open(f"{root}/{snapshot}/_ready/{dataset}.txt", "w") as f:
            f.write(snapshot)
        events.append((len(events), datetime(2026, 1, 4), datetime(2026, 1, 4), "put", key, 10))
    schema = "event_id long, event_time timestamp, received_at timestamp, event_type string, path string, size_bytes long"
    table = spark.createDataFrame(events, schema)
    return lambda snapshot: SnapshotLoad(spark, root, table, snapshot), root


class Stop(Exception):
    pass


class StoppingWarehouse(Warehouse):
    """Stops like a killed job before the given step: a write or commit of production."""

    stop_at = None

    def store(self, name, df):
        if name == self.stop_at:
            raise Stop
        return super().store(name, df)

    def commit(self, tables, views=None, **notes):
        if self.stop_at == "commit" and "refresh" in notes:
            raise Stop
        return super().commit(tables, views, **notes)


def _warehouse(spark, scratch, stop_at=None):
    wh = StoppingWarehouse(spark, f"{scratch}/wh-{uuid.uuid4().hex[:6]}", f"r_{uuid.uuid4().hex[:8]}")
    wh.write("title_basics", titles(spark))
    wh.write("title_akas", akas(spark))
    wh.stop_at = stop_at
    return wh


def _rows(wh):
    return [Counter(map(tuple, wh.table(d).collect())) for d in HEADS]


def _by_name(wh):
    return [Counter(map(tuple, wh.spark.table(wh.qualified(d)).collect())) for d in HEADS]


def test_staging_keeps_rejected_lines_apart(spark, scratch, landed):
    wh = _warehouse(spark, scratch)
    for _ in range(2):
        assert refresh.stage(wh, landed[0]("20260104"), "title_basics") == (3, 2, 1)
        assert wh.table("stg_title_basics").columns == TITLES.names
        bad = {(r.line_no, r.column) for r in wh.table("rejected_title_basics").collect()}
        assert bad == {(5, "startYear"), (7, "runtimeMinutes")}  # the latter ends in a carriage return
    # Without rejected lines both tables are there all the same.
    assert refresh.stage(wh, landed[0]("20260111"), "title_basics") == (2, 0, 1)
    assert wh.table("rejected_title_basics").count() == 0


@pytest.mark.parametrize("stop_at", ["title_basics", "title_akas", "commit"])
def test_a_stopped_refresh_ends_as_if_it_had_not(spark, scratch, landed, stop_at):
    whole = _warehouse(spark, scratch)
    before = _rows(whole)
    counts = sorted(refresh.weekly_refresh(spark, whole, landed[0]("20260104")).collect())

    wh = _warehouse(spark, scratch, stop_at)
    with pytest.raises(Stop):
        refresh.weekly_refresh(spark, wh, landed[0]("20260104"))
    assert _rows(wh) == _by_name(wh) == before
    again = StoppingWarehouse(spark, wh.root, wh.database)
    written = refresh.unfinished_refresh(again)[1]
    assert list(written) == {"title_basics": [], "title_akas": ["title_basics"], "commit": ["title_akas", "title_basics"]}[stop_at]
    assert refresh.finish_refresh(spark, again, landed[0]) == "20260104"
    assert _rows(again) == _by_name(again) == _rows(whole)
    assert again.state()["counts"] == whole.state()["counts"] and len(counts) == 2
    # With nothing left to finish, another restart changes nothing.
    assert refresh.finish_refresh(spark, again, landed[0]) is None
    assert _rows(again) == _rows(whole)


def test_a_repeated_title_id_fails_before_any_change(spark, scratch, landed):
    wh = _warehouse(spark, scratch)
    before, commits = _rows(wh), wh.last_commit()
    load = landed[0]("20260104")
    line = "tt1\tmovie\tTwice\tTwice\t0\t2020"
    load._lines["title_basics"] = spark.createDataFrame([("p", i, line) for i in (2, 3)], "path string, line_no long, line string")
    with pytest.raises(DuplicateKeyError):
        refresh.weekly_refresh(spark, wh, load)
    assert _rows(wh) == before and wh.last_commit() == commits


def test_rollback_restores_both_tables(spark, scratch, landed):
    wh = _warehouse(spark, scratch)
    states = [_rows(wh)]
    for snapshot in ("20260104", "20260111"):
        refresh.weekly_refresh(spark, wh, landed[0](snapshot))
        states.append(_rows(wh))
    refresh.roll_back(wh, "20260111")
    assert _rows(wh) == _by_name(wh) == states[1]
    with pytest.raises(LookupError):
        refresh.roll_back(wh, "20260111")  # undone already
    refresh.weekly_refresh(spark, wh, landed[0]("20260111"))
    assert _rows(wh) == states[2]
    refresh.roll_back(wh, "20260104")  # undoes the later one too
    assert _rows(wh) == states[0]

    refresh.weekly_refresh(spark, wh, landed[0]("20260104"))
    after = _rows(wh)
    first = wh.state(2)["tables"]["title_akas"][0]
    os.rename(first, f"{first}-moved")
    with pytest.raises(LookupError, match="gone"):
        refresh.roll_back(wh, "20260104")
    assert _rows(wh) == after


def test_arrivals_are_refreshed_once_across_a_stop(spark, scratch, landed):
    load_for, root = landed
    whole = _warehouse(spark, scratch)
    for snapshot in ("20260104", "20260111"):
        refresh.weekly_refresh(spark, whole, load_for(snapshot))

    wh = _warehouse(spark, scratch)
    original, calls = wh.commit, []

    def stop_after_the_first(tables, views=None, **notes):
        number = original(tables, views, **notes)
        if "refresh" in notes:
            calls.append(notes["refresh"])
            if len(calls) == 1:
                raise Stop  # the tables are current, the stream's batch is not recorded
        return number

    wh.commit = stop_after_the_first
    with pytest.raises(Exception):
        refresh_on_arrival(spark, marker_stream(spark, root), wh, load_for, f"{scratch}/ck")
    for _ in range(2):
        refresh_on_arrival(spark, marker_stream(spark, root), wh, load_for, f"{scratch}/ck")
    assert calls == ["20260104", "20260111"]
    assert _rows(wh) == _rows(whole)
    assert sorted(applied(wh).collect()) == sorted(applied(whole).collect())


def test_sync_deletes_corrects_and_spares_unreadable_lines(spark, scratch, landed):
    wh = _warehouse(spark, scratch)
    # tt61 stands on a rejected line only: its rows stay, once each.
    kept = ("tt61", "movie", "Kept", "Kept", False, 1999, None, 80, None)
    wh.write("title_basics", wh.table("title_basics").unionByName(spark.createDataFrame([kept, kept], TITLES)))
    changes = {(r.dataset, r.id, r.ordering): r.change for r in sync_snapshot(wh, landed[0]("20260104")).collect()}
    basics, aliases = _rows(wh)
    assert basics[kept] == 1 and {r[0] for r in basics} == {"tt1", "tt60", "tt61", None}
    assert {r[:2] for r in aliases} == {("tt1", 9), ("tt60", 1), (None, 1)} | {("tt1", i) for i in (1, 2, 3)}
    assert changes["title_basics", "tt1", None] == changes["title_basics", None, None] == "changed"
    assert changes["title_basics", "tt60", None] == "inserted" and changes["title_basics", "tt3", None] == "deleted"
    assert ("title_basics", "tt61", None) not in changes and ("title_akas", "tt1", 1) not in changes
    assert changes["title_akas", "tt1", 9] == "inserted" and changes["title_akas", "tt8", 1] == "deleted"
    assert sync_snapshot(wh, landed[0]("20260104")).count() == 0
    assert _rows(wh) == [basics, aliases]


def test_drift_of_equal_and_of_disjoint_columns(spark):
    old, new = titles(spark), titles(spark).select(*(F.lit("x").alias(c) if c == "genres" else F.col(c) for c in TITLES.names))
    found = {r.column: r for r in column_drift(old, new.unionByName(new)).collect()}
    assert [found[c].distance for c in TITLES.names] == [0.0] * 8 + [1.0]
    assert (found["tconst"].rows_before, found["tconst"].rows_after, found["tconst"].nulls_after) == (12, 24, 4)
    empty = column_drift(old, old.where("false")).collect()
    assert len(empty) == 9 and all(r.distance is None and r.rows_after == 0 for r in empty)


def test_merges_read_their_source_once(spark, scratch):
    wh = Warehouse(spark, scratch, f"once_{uuid.uuid4().hex[:8]}")
    wh.write("title_basics", titles(spark))
    wh.write("title_akas", akas(spark))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for pdf in batches:
            read.add(len(pdf))
            yield pdf

    new_titles = titles(spark).where("tconst = 'tt1' or tconst is null")
    refresh.upsert_titles(wh, new_titles.mapInPandas(counted, TITLES))
    assert read.value == new_titles.count() == 3
    refresh.insert_new_akas(wh, akas(spark).mapInPandas(counted, AKAS))
    assert read.value == 3 + akas(spark).count()
    assert wh.table("title_basics").count() == titles(spark).count() + 2
