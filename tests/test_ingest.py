"""Landing inventory, file selection and tolerant typed loads over made-up gzip files."""

import datetime as dt
import gzip
import os

import pyarrow as pa

from cinelake.plans.ingest import SnapshotLoad, header_drift, null_token_profile, ragged_row_profile
from cinelake.sources import landing, tsv

HEADER = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres"
AKAS_HEADER = "titleId\tordering\ttitle\tregion\tlanguage\ttypes\tattributes\tisOriginalTitle"

# Made-up snapshot lines, with the kinds of damage landed files carry.
BASICS = [
    HEADER,
    "tt1\tmovie\tAlpha\tAlpha\t0\t2000\t\\N\t100\tDrama,Action",
    "tt2\tmovie\t\"Quoted\tQuoted\t1\t1999\tNULL\t\t\\N",  # leading quote kept, NULL spellings
    "tt3\tmovie\tShort line",  # too few fields: padded with NULL
    "tt4\tmovie\tLong\tLong\t0\t2001\t\\N\t90\tDrama\textra",  # extra field dropped
    "tt5\tmovie\tBad runtime\tBad\t0\t2001\t\\N\t90min\tDrama",  # rejected: runtimeMinutes
    "",  # blank line skipped
    "tt6\tmovie\tBad flag\tBad\tmaybe\t2001\t\\N\t90\tDrama",  # rejected: isAdult
    "\\N\tmovie\tNo id\tNo id\t0\t2002\t\\N\t80\tComedy",  # NULL id kept
]
AKAS = [AKAS_HEADER, "tt1\t1\tAlpha\tUS\ten\t\\N\t\\N\t1", "tt1\tx\tAlpha\tDE\t\\N\t\\N\t\\N\t0"]


def _write(root, key, lines):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wb") as fh:
        for line in lines:
            fh.write(line.encode("utf-8") + b"\n")


def _events(spark, rows):
    schema = "event_id long, event_time timestamp, received_at timestamp, event_type string, path string, size_bytes long"
    return spark.createDataFrame(rows, schema)


def _t(minute):
    return dt.datetime(2026, 1, 11, 2, minute)


def _landing(spark, root):
    basics = "20260111/title_basics/p000/title.basics.tsv.gz"
    akas = "20260111/title_akas/p000/title.akas.tsv.gz"
    _write(root, basics, BASICS)
    _write(root, akas, AKAS)
    _write(root, "20260111/title_basics/p000/notes.tsv.gz", ["not a snapshot file"])
    rows = [
        (1, _t(0), _t(1), "put", basics, 10),
        (1, _t(0), _t(1), "put", basics, 10),  # delivered twice
        (2, _t(2), _t(3), "put", akas, 20),
        (3, _t(2), _t(3), "put", "20260111/title_basics/p000/notes.tsv.gz", 5),
        (4, _t(4), _t(5), "put", "20260111/title_basics/p001/title.basics.tsv.gz.tmp", 7),
        (5, _t(6), _t(7), "delete", "20260111/title_basics/p001/title.basics.tsv.gz.tmp", None),
        (6, _t(8), _t(9), "put", "20260111/_ready/p000.txt", 9),
        (7, _t(9), _t(9), "put", "20260104/title_basics/p000/title.basics.tsv.gz", 3),
        (8, _t(9), _t(9), "delete", "20260104/title_basics/p000/title.basics.tsv.gz", None),  # tie: delete wins
    ]
    return _events(spark, rows)


def test_inventory_route_and_selection(spark, scratch):
    events = _landing(spark, scratch)
    objects = landing.inventory(events)
    assert sorted(r.path for r in objects.collect()) == [
        "20260111/_ready/p000.txt",
        "20260111/title_akas/p000/title.akas.tsv.gz",
        "20260111/title_basics/p000/notes.tsv.gz",
        "20260111/title_basics/p000/title.basics.tsv.gz",
    ]
    routes = {r.name: (r.dataset, r.route_key) for r in landing.route(objects).collect()}
    assert routes["title.akas.tsv.gz"] == ("title_akas", "title_akas/title.akas.tsv.gz")
    assert routes["p000.txt"] == ("p000_txt", "p000_txt/p000.txt")
    chosen = landing.select_files(objects, "20260111/title_basics/", ".*title.basics.tsv.gz").collect()
    assert [r.path for r in chosen] == ["20260111/title_basics/p000/title.basics.tsv.gz"]
    ready = landing.snapshot_readiness(objects).collect()
    assert [(r.snapshot_id, r.basics_files, r.akas_files, r.markers, r.ready) for r in ready] == [
        ("20260111", 1, 1, 1, True)
    ]


def test_typed_load_keeps_bad_lines_apart(spark, scratch):
    load = SnapshotLoad(spark, scratch, _landing(spark, scratch), "20260111")
    rows = {r.tconst: r for r in load.titles().collect()}
    assert sorted(rows, key=str) == sorted(["tt1", "tt2", "tt3", "tt4", None], key=str)
    assert rows["tt1"].isAdult is False and rows["tt1"].endYear is None and rows["tt1"].runtimeMinutes == 100
    assert rows["tt2"].primaryTitle == '"Quoted' and rows["tt2"].isAdult is True
    assert rows["tt2"].runtimeMinutes is None and rows["tt2"].genres is None
    assert rows["tt3"].originalTitle is None and rows["tt4"].genres == "Drama"
    rejects = sorted((r.dataset, r.line_no, r.column) for r in load.rejects().collect())
    assert rejects == [("title_akas", 3, "ordering"), ("title_basics", 6, "runtimeMinutes"), ("title_basics", 8, "isAdult")]
    assert load.akas().count() == 1


def test_profiles(spark, scratch):
    load = SnapshotLoad(spark, scratch, _landing(spark, scratch), "20260111")
    tokens = {(r.dataset, r.column, r.token): r.lines for r in null_token_profile(load).collect()}
    assert tokens[("title_basics", "endYear", "NULL")] == 1
    assert tokens[("title_basics", "runtimeMinutes", "empty")] == 1
    assert tokens[("title_basics", "genres", "missing")] == 1
    ragged = [(r.dataset, r.short_lines, r.long_lines) for r in ragged_row_profile(load).collect()]
    assert ragged == [("title_basics", 1, 1)]
    assert header_drift(load).count() == 0


def test_paths_with_spaces_and_signs_are_exact(spark, scratch):
    root = f"{scratch}/landing area 100%"
    key = "20260104/title_basics/p 0+1%20/title.basics.tsv.gz"
    os.makedirs(os.path.dirname(f"{root}/{key}"))
    with gzip.open(f"{root}/{key}", "wt") as f:
        f.write("header\nline\n")
    lines = tsv.read_lines(spark, root, [key]).collect()
    assert [(r.path, r.line_no, r.line) for r in lines] == [(key, 1, "header"), (key, 2, "line")]


def test_lines_are_numbered_by_column_across_batches():
    files = [["a", "a", "b"], [], ["b", "c", "b", "a"]]
    batches = [pa.RecordBatch.from_pydict({"file": pa.array(f, pa.string()), "line": pa.array(f, pa.string())}) for f in files]
    numbered = [b["line_no"].to_pylist() for b in tsv._number_lines(iter(batches))]
    assert numbered == [[1, 2, 1], [], [2, 1, 3, 3]]
