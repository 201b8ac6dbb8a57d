"""Groups of nearly equal embeddings, by spherical-cap filters from random product codes.

A vector is cut into two halves, and each half has CODE random directions.  Any pair of
them is a filter, and a vector's score there is the sum of its two products: CODE**2
filters for the price of 2 * CODE.  A vector passes all filters that score within MARGIN
of its best one.  They are list-decoded: a direction of the first half is only paired with
those of the second half that still reach the bound.

Vectors are compared if they share a label and a filter.  Equal ones are one entry.  A
filter with many vectors is cut into tiles of two parts with at most PART of them on
average, so its work is spread over tasks of bounded size.  A tile is compared as one
product of matrices.  It returns links per vector and one pointer into each of its groups,
never pairs.  Vectors that share several filters are counted in the first of these.
"""

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from cinelake.operators.components import link_components
from cinelake.operators.skew import spread_join
from cinelake.sources.scratch import materialize

LEAST_COSINE = 0.98
CODE = 256
MARGIN = 0.06
PART = 512


@lru_cache(maxsize=8)
def _directions(size: int) -> np.ndarray:
    """CODE random unit vectors of one size, the same in every task."""
    drawn = np.random.default_rng(size).standard_normal((CODE, size))
    return drawn / np.maximum(np.linalg.norm(drawn, axis=1, keepdims=True), 1e-300)


def decode_filters(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) of all filters that the rows of `units` pass, sorted."""
    half = (units.shape[1] + 1) // 2
    one = units[:, :half] @ _directions(half).T
    two = units[:, half:] @ _directions(units.shape[1] - half).T if units.shape[1] > half else np.zeros((len(units), 1))
    left = one.max(1) - MARGIN
    row, first = np.nonzero(one >= left[:, None])
    # What the second half must add for the sum to be within MARGIN of the best one.
    wanted = two.max(1)[row] + left[row] - one[row, first]
    pair, second = np.nonzero(two[row] >= wanted[:, None])
    return row[pair], first[pair] * CODE + second


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), float)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@F.pandas_udf(ArrayType(IntegerType()))
def _filters(vectors: pd.Series) -> pd.Series:
    out = np.empty(len(vectors), object)
    for _, same in vectors.groupby(vectors.map(len)):
        for low in range(0, len(same), 1024):
            part = same.iloc[low : low + 1024]
            row, found = decode_filters(_unit_rows(part))
            cuts = np.searchsorted(row, np.arange(1, len(part)))
            out[vectors.index.get_indexer(part.index)] = pd.Series(np.split(found.astype(np.int32), cuts)).to_numpy()
    return pd.Series(out)


def _groups(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix the first row that links lead to."""
    least = np.arange(len(linked))
    while True:
        near = np.where(linked, least, len(least)).min(1)
        new = np.minimum(least, near)
        new = np.minimum(new, new[new])
        if (new == least).all():
            return least
        least = new


def _compare(tile: pd.DataFrame) -> pd.DataFrame:
    """(node, other, n_links) of the linked vectors of one tile."""
    this, x, y = tile["filter"].iat[0], tile["x"].iat[0], tile["y"].iat[0]
    units, part = _unit_rows(tile["vector"]), tile["part"].to_numpy()
    linked = units @ units.T >= LEAST_COSINE
    np.fill_diagonal(linked, False)
    if x != y:  # pairs within a part have their own tile
        linked &= part[:, None] != part
    rows = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(rows, rows)]
    node, copies = tile["node"].to_numpy()[rows], tile["copies"].to_numpy()[rows]
    # Filters before this one that two vectors share: they were counted there.
    earlier = [f[f < this] for f in tile["filters"].iloc[rows]]
    names, cell = np.unique(np.concatenate([np.zeros(0, np.int32), *earlier]), return_inverse=True)
    held = np.zeros((len(rows), len(names)), np.float32)
    held[np.repeat(np.arange(len(rows)), [len(f) for f in earlier]), cell] = 1
    new = linked & (held @ held.T == 0)
    return pd.DataFrame({"node": node, "other": node[_groups(linked)] if len(rows) else node, "n_links": new @ copies})


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite part, and not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_groups(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of `vectors` (vec_id, embedding, label).

    Vectors with the same label and number of parts link if their cosine is LEAST_COSINE
    or more.  n_links counts the other rows that a row links with, and component_id is the
    least vec_id that links lead to, its own included.  A null label, or a vector that is
    null, empty, zero or not finite, links with nothing.  Repeated rows link with each
    other; rows without vec_id take part, but name no group.
    """
    cells = F.transform("embedding", lambda x: x.cast("double") + 0.0)
    rows = vectors.select("vec_id", "label", cells.alias("vector"))
    usable = F.col("label").isNotNull() & _usable(F.col("vector"))
    node = F.when(usable, F.xxhash64("label", "vector"))
    rows = materialize(rows.select("vec_id", "label", F.when(usable, F.col("vector")).alias("vector"), node.alias("node")), "vectors")
    usable = rows.where("node is not null")
    one_each = usable.groupBy("node", "label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
    one_each = materialize(one_each.withColumn("filters", _filters("vector")), "vector-filters")

    passed = one_each.select("node", "label", F.size("vector").alias("size"), F.explode("filters").alias("filter"))
    bucket = ["label", "size", "filter"]
    parts = passed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = parts.select(*bucket, F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    members = spread_join(passed, parts, bucket).withColumn("part", F.pmod("node", "parts").cast("int"))
    # Part p meets every part q, itself included, in the tile (lesser, greater).
    tiles = members.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("q")).select(
        "node", *bucket, "part", F.least("part", "q").alias("x"), F.greatest("part", "q").alias("y")
    )
    tiles = spread_join(tiles, one_each.select("node", "vector", "copies", "filters"), ["node"])
    links = tiles.groupBy(*bucket, "x", "y").applyInPandas(_compare, "node long, other long, n_links long")
    links = materialize(links, "vector-links")

    groups = link_components(links, "node", "other")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    found = one_each.select("node", "copies", "least").join(counts, "node", "left").join(groups, "node", "left")
    found = found.withColumn("component", F.coalesce("component", "node"))
    ids = found.groupBy("component").agg(F.min("least").alias("component_id"))
    found = spread_join(found, ids, ["component"]).select(
        "node", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    out = spread_join(rows.select("vec_id", "node"), found, ["node"], "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).cast("long")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
