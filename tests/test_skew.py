"""Hot-key joins give exactly the rows of a plain join, with hot keys split into pieces."""

import random
from collections import Counter

import pytest

from cinelake.operators.skew import hot_keys, partition_share, spread_join


def _many_rows():
    rng = random.Random(11)
    rows = []
    for i in range(600):
        # One key holds well over a third of the rows; a second key is warm.
        r = rng.random()
        key = "hot" if r < 0.4 else ("warm" if r < 0.48 else f"k{rng.randrange(40)}")
        rows.append((key, rng.randrange(3), i))
    rows += [(None, 1, 1000), (None, 1, 1000), ("hot", None, 1001)]  # NULL key parts
    rows += [("hot", 0, 5), ("hot", 0, 5), ("k1", 2, 7), ("k1", 2, 7)]  # repeated rows
    return rows


def _one_rows():
    rows = [(f"k{i}", j, f"v{i}-{j}") for i in range(0, 40, 2) for j in range(3)]
    rows += [("hot", j, f"hot-{j}") for j in range(3)] + [("warm", 0, "warm-0")]
    rows += [(None, 1, "null-key"), ("unused", 0, "unused")]
    return rows


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("keys", [["a"], ["a", "b"]])
def test_spread_join_equals_plain_join(spark, how, keys):
    many = spark.createDataFrame(_many_rows(), "a string, b int, x int")
    one = spark.createDataFrame(_one_rows(), "a string, b int, v string")
    if keys == ["a"]:
        one = one.where("b = 0").drop("b")
    got = spread_join(many, one, keys, how)
    want = many.join(one, keys, how)
    cols = sorted(want.columns)
    assert sorted(got.columns) == cols
    assert Counter(got.select(cols).collect()) == Counter(want.select(cols).collect())


def test_hot_keys_are_those_beyond_a_partitions_share(spark):
    many = spark.createDataFrame(_many_rows(), "a string, b int, x int")
    share = partition_share(many)
    assert share == -(-len(_many_rows()) // int(spark.conf.get("spark.sql.shuffle.partitions")))
    hot = {r.a: r._hot_pieces for r in hot_keys(many, ["a"], share).collect()}
    assert set(hot) == {"hot"} and hot["hot"] >= 3


def test_spread_join_rejects_joins_that_drop_many_rows(spark):
    df = spark.createDataFrame([("a", 1)], "a string, x int")
    with pytest.raises(ValueError):
        spread_join(df, df, ["a"], "right")
