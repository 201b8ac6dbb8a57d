"""Connected components against a brute-force union-find on random bipartite graphs."""

import random

import pytest

from cinelake.operators import components
from cinelake.operators.components import connected_components, link_components


def _brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
        find(n)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comp.values() for n in ms}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    # A long chain (deep components) plus random links and one key shared by many nodes.
    edges = [(f"n{i:03d}", f"c{i}") for i in range(40)] + [(f"n{i + 1:03d}", f"c{i}") for i in range(40)]
    edges += [(f"n{rng.randrange(100, 200)}", f"r{rng.randrange(60)}") for _ in range(150)]
    edges += [(f"n{i}", "hot") for i in range(300, 340)]
    edges += [("n999", "alone")]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == _brute(edges)


def test_components_split_hot_keys_nodes_and_labels(spark):
    rng = random.Random(3)
    # One key links a third of all edges; one node has many keys; one big component.
    edges = [(f"n{i}", "hot") for i in range(200)]
    edges += [("n5", f"many{j}") for j in range(60)]
    edges += [(f"m{i}", f"c{i}") for i in range(150)] + [(f"m{i + 1}", f"c{i}") for i in range(150)]
    edges += [(f"x{rng.randrange(80)}", f"r{rng.randrange(50)}") for _ in range(120)]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == _brute(edges)


@pytest.mark.parametrize("order", ["ascending", "random", "least last"])
def test_long_chains_take_few_rounds(spark, monkeypatch, order):
    ids = list(range(1600))
    if order == "random":
        random.Random(5).shuffle(ids)
    elif order == "least last":
        ids.reverse()
    rounds = []
    contract = components._contract
    monkeypatch.setattr(components, "_contract", lambda *a: rounds.append(1) or contract(*a))
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = {(r.node, r.component) for r in link_components(chain).collect()}
    assert got == {(i, 0) for i in ids}
    assert len(rounds) <= 15


def test_links_may_repeat_loop_or_miss_an_end(spark):
    links = spark.createDataFrame([(3, 2), (2, 3), (2, 2), (7, 7), (None, 1), (9, 8), (8, 3)], "a long, b long")
    got = {r.node: r.component for r in link_components(links).collect()}
    assert got == {2: 2, 3: 2, 8: 2, 9: 2, 7: 7}
    assert link_components(links.where("a > 100")).count() == 0
