from __future__ import annotations

import random

from ledgerflow.llm.components import connected_components


def reached(edges):
    """Smallest node that each node reaches, by repeated passes over all edges."""
    low = {x: x for edge in edges for x in edge if edge[0] != edge[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_equals_brute_force(spark):
    rng = random.Random(4)
    path = [(k, k + 1) for k in range(-20, 20)]
    star = [(100, 100 + k) for k in range(1, 60)]
    edges = path + star + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + path[:5] + [(7, 7), (999, 999)]
    rng.shuffle(edges)
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == reached(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
