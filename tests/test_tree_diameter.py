"""Longest invite paths against breadth-first search from every node."""

from __future__ import annotations

import random
from collections import defaultdict, deque

from casekit.operators.graph import connected_components, tree_diameter


def longest_paths(parents: dict[int, int]) -> set[tuple[int, int, int, int, int]]:
    near = defaultdict(set)
    for child, parent in parents.items():
        if child != parent:
            near[child].add(parent)
            near[parent].add(child)
    best = {}
    for start in near:
        hops, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for other in near[node] - hops.keys():
                hops[other] = hops[node] + 1
                queue.append(other)
        far = min((-h, *sorted((start, node))) for node, h in hops.items())
        key = min(hops), len(hops)
        best[key] = min(best.get(key, far), far)
    return {(root, n, -h, a, b) for (root, n), (h, a, b) in best.items()}


def found_paths(spark, parents: dict[int, int]) -> set[tuple[int, int, int, int, int]]:
    edges = spark.createDataFrame([(p, c) for c, p in parents.items() if p != c], "src long, dst long")
    nodes = edges.select("src").union(edges.select("dst")).distinct().toDF("id")
    return {tuple(r) for r in tree_diameter(connected_components(nodes, edges), edges).collect()}


def test_cycle_with_branches(spark):
    parents = {1: 0, 6: 1, 5: 6, 3: 1, 4: 5, 7: 5, 2: 6, 0: 4}
    found = found_paths(spark, parents)
    assert found == longest_paths(parents)
    assert [row[2] for row in found] == [4]


def test_many_random_components(spark):
    """Trees, mutual parents and cycles of many lengths, all in one graph."""
    rng, parents = random.Random(7), {}
    for first in range(0, 6000, 20):
        ids = rng.sample(range(first, first + 20), rng.randint(2, 20))
        ring = ids[:rng.randint(1, len(ids))]
        parents |= dict(zip(ring, ring[1:] + ring[:1]))
        for place in range(len(ring), len(ids)):
            parents[ids[place]] = rng.choice(ids[max(0, place - rng.randint(1, 20)):place])
    assert found_paths(spark, parents) == longest_paths(parents)
