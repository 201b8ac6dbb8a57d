"""Connected components by contracting a graph, in rounds that grow with its logarithm.

Each round orders the nodes by a hash of their ids, new in every round, and points every
node at its least neighbour, or at itself if it is the least.  Those pointers form trees.
Following them twice leaves each tree one node or a few, and the edges between those are
the next round's graph.  Under half of a chain's nodes are left each time, whatever order
their ids run in: a chain of 1,600 nodes takes about ten rounds.  At the end the rounds' pointers are followed from the last to the first, and
each component is named by its least id.

Nodes that share a link key are joined through the key's least node, so a key shared by
many nodes costs one edge per node rather than a quadratic number of pairs.

A round's pointers and edges are written to the session's shared checkpoint folder and
read back, which cuts lineage and survives lost executors.  Joins split hot nodes (see
operators.skew): a node with a third of all edges is never one task's work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.skew import spread_join
from cinelake.sources.scratch import materialize


def _rank(node: str, turn: int):
    return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("h"), F.col(node).alias("n"))


def _contract(edges: DataFrame, rows: int, turn: int) -> tuple[DataFrame, DataFrame]:
    """(pointers n -> p, edges between the pointed-at nodes) after one round."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(_rank("b", turn)).alias("m"))
    up = materialize(
        least.select(F.col("a").alias("n"), F.least(F.col("m"), _rank("a", turn))["n"].alias("p")),
        "components-pointers",
    )
    nodes = up.count()
    further = up.select(F.col("n").alias("p"), F.col("p").alias("q"))
    up = materialize(
        spread_join(up, further, ["p"], rows=nodes).select("n", F.col("q").alias("p")), "components-pointers"
    )
    left = spread_join(edges, up.select(F.col("n").alias("a"), F.col("p").alias("pa")), ["a"], rows=rows)
    ends = spread_join(left, up.select(F.col("n").alias("b"), F.col("p").alias("pb")), ["b"], rows=rows)
    moved = ends.where("pa != pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
    return up, materialize(moved.distinct(), "components-edges")


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node in `links`, pairs of linked nodes.

    Links may repeat, run either way, or join a node to itself; a link with a NULL end is
    no link.  The component is its least node.  A node without links is not returned.
    """
    whole = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = materialize(
        whole.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "components-edges"
    )
    loops = edges.where("a = b").select(F.col("a").alias("n"), F.col("a").alias("p"))
    edges, rounds = edges.where("a != b"), []
    while rows := edges.count():
        up, edges = _contract(edges, rows, len(rounds))
        rounds.append(up)
    if not rounds:
        return loops.select(F.col("n").alias("node"), F.col("p").alias("component"))
    top = rounds.pop()
    while rounds:
        later = top.select(F.col("n").alias("p"), F.col("p").alias("q"))
        top = materialize(
            spread_join(rounds.pop(), later, ["p"], "left").select("n", F.coalesce("q", "p").alias("p")),
            "components-pointers",
        )
    least = top.groupBy("p").agg(F.min("n").alias("component"))
    named = spread_join(top, least, ["p"]).select(F.col("n").alias("node"), "component")
    alone = loops.join(top, "n", "left_anti").select(F.col("n").alias("node"), F.col("p").alias("component"))
    return named.unionByName(alone)


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component, size) for every node of `edges`, where nodes sharing a key are linked."""
    held = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).dropna().distinct()
    held = materialize(held, "components-keys")
    # Every node also links to itself, so that nodes whose keys nobody shares are kept.
    least = held.groupBy("k").agg(F.min("n").alias("least"))
    labels = materialize(link_components(spread_join(held, least, ["k"]), "n", "least"), "components-labels")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return spread_join(labels, sizes, ["component"]).select(F.col("node").alias(node), "component", "size")
