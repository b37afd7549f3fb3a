"""Credit clusters and look-alike playlists checked against brute force."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F
from mixlens.operators import graph
from mixlens.operators.snapshots import current_pages, explode_items, usable_entries


def _clusters(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    label = {n: find(n) for n in nodes}
    least = {}
    for n, r in label.items():
        least[r] = min(least.get(r, n), n)
    return {n: least[label[n]] for n in nodes}


def test_components_match_union_find_on_a_chain_and_a_star(spark):
    # A long chain (deep), a star (a hub) and a lone node.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    star = [("s000", f"s{i:03d}") for i in range(1, 30)]
    edges = chain + star
    nodes = sorted({n for e in edges for n in e} | {"z"})
    got = graph.components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "u string, v string"),
    ).collect()
    assert {r.node: r.component for r in got} == _clusters(nodes, edges)


def _exact_pairs(sets, threshold):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_components_settle_only_when_both_steps_do(spark):
    # The large-star step alone leaves this graph unchanged before it is joined up.
    edges = [("n4", "n1"), ("n4", "n2"), ("n5", "n2"), ("n5", "n3")]
    got = graph.components(
        spark.createDataFrame([(f"n{i}",) for i in range(1, 6)], "node string"),
        spark.createDataFrame(edges, "u string, v string"),
    ).collect()
    assert {r.component for r in got} == {"n1"}


def test_components_match_union_find_on_random_graphs(spark):
    # Many small random graphs side by side, kept apart by their node numbers.
    rng = random.Random(5)
    nodes, edges = [], []
    for g in range(150):
        size = rng.randint(2, 9)
        nodes += [g * 10 + i for i in range(size)]
        edges += [tuple(g * 10 + rng.randrange(size) for _ in "uv") for _ in range(rng.randint(1, size + 2))]
    got = graph.components(
        spark.createDataFrame([(n,) for n in nodes], "node bigint"),
        spark.createDataFrame(edges, "u bigint, v bigint"),
    ).collect()
    assert {r.node: r.component for r in got} == _clusters(nodes, edges)
