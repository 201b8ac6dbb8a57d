"""Upserts and insert-only merges: three-valued change tests, NULL keys, properties."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.operators.merge import (
    DuplicateKeyError,
    classify,
    insert_missing,
    new_rows,
    require_unique_keys,
    upsert,
)

SCHEMA = "k string, a long, b string, c string"
TRACKED = ["a", "b"]


def _target(spark):
    return spark.createDataFrame(
        [("k1", 1, "x", "keep"), ("k2", 1, None, "keep"), ("k3", 1, "y", "keep"), (None, 1, "z", "keep")],
        SCHEMA,
    )


def _source(spark):
    return spark.createDataFrame(
        [("k1", 2, "x", "new"), ("k2", 1, "q", "new"), ("k4", 5, "w", "new"), (None, 1, "z", "new")],
        SCHEMA,
    )


def _classes(df):
    return sorted(((r.t.k if r.t else r.s.k, r._class) for r in df.collect()), key=str)


def test_classify_three_valued_and_null_safe(spark):
    plain = _classes(classify(_target(spark), _source(spark), ["k"], TRACKED))
    assert plain == sorted([("k1", "update"), ("k2", "unchanged"), ("k3", "retained"), ("k4", "insert"),
                            (None, "retained"), (None, "insert")], key=str)
    safe = dict(_classes(classify(_target(spark), _source(spark), ["k"], TRACKED, null_safe=True)))
    assert safe["k2"] == "update"


def test_upsert_overwrites_tracked_only_and_never_deletes(spark):
    rows = {(r.k, r.c): r for r in upsert(_target(spark), _source(spark), ["k"], TRACKED).collect()}
    assert len(rows) == 6
    assert (rows[("k1", "keep")].a, rows[("k1", "keep")].b) == (2, "x")  # untracked c kept
    assert rows[("k2", "keep")].b is None  # change from NULL is not seen
    assert rows[("k4", "new")].a == 5 and ("k3", "keep") in rows
    assert (None, "keep") in rows and (None, "new") in rows  # NULL keys never match


def test_insert_only_merge_on_composite_key(spark):
    target = spark.createDataFrame([("t1", 1, "US"), ("t1", 2, "DE"), (None, 1, "FR")], "id string, o long, r string")
    source = spark.createDataFrame(
        [("t1", 1, "GB"), ("t1", 3, "IT"), ("t2", 1, "US"), (None, 1, "FR"), ("t2", None, "ES")],
        "id string, o long, r string",
    )
    added = sorted((tuple(r) for r in new_rows(target, source, ["id", "o"]).collect()), key=str)
    assert added == sorted([("t1", 3, "IT"), ("t2", 1, "US"), (None, 1, "FR"), ("t2", None, "ES")], key=str)
    merged = insert_missing(target, source, ["id", "o"])
    assert merged.count() == 7
    assert merged.where("id = 't1' AND o = 1").first().r == "US"  # existing rows never change


def test_duplicate_source_key_fails_before_writing(spark):
    dup = spark.createDataFrame([("k1", 1, "x", "c"), ("k1", 2, "y", "c"), (None, 1, "z", "c"), (None, 1, "z", "c")], SCHEMA)
    with pytest.raises(DuplicateKeyError):
        require_unique_keys(dup, ["k"])
    require_unique_keys(_source(spark), ["k"])


keys = st.sampled_from(["a", "b", "c", "d", "e"])
values = st.one_of(st.none(), st.integers(0, 2))


@settings(max_examples=8, deadline=None)
@given(
    st.dictionaries(keys, st.tuples(values, values), max_size=5),
    st.dictionaries(keys, st.tuples(values, values), max_size=5),
)
def test_upsert_properties(spark, target_rows, source_rows):
    schema = "k string, a long, b long"
    target = spark.createDataFrame([(k, a, b) for k, (a, b) in target_rows.items()], schema)
    source = spark.createDataFrame([(k, a, b) for k, (a, b) in source_rows.items()], schema)
    once = upsert(target, source, ["k"], ["a", "b"])
    twice = upsert(once, source, ["k"], ["a", "b"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    got = {r.k for r in once.collect()}
    assert got == set(target_rows) | set(source_rows)  # no key vanishes, new keys added
