"""Eigenvector centrality of small and large graphs against dense matrices."""

from __future__ import annotations

import numpy as np
import pytest

from casekit.operators import graph


@pytest.mark.parametrize("limit", [0, 40, 1 << 17])
def test_small_and_large_graphs_get_the_same_centrality(spark, monkeypatch, limit):
    """Whether graphs are solved within tasks, by joins, or some this way and some that."""
    monkeypatch.setattr(graph, "SMALL_GRAPH_EDGES", limit)
    rng = np.random.default_rng(3)
    vertices, edges, want = [], [], {}
    for g, n in enumerate([1, 4, 9]):
        matrix = np.triu(rng.random((n, n)), 1)
        matrix += matrix.T
        values, vectors = np.linalg.eigh(matrix + np.eye(n))
        main = np.abs(vectors[:, values.argmax()])
        want |= {(g, 10 * i): value for i, value in enumerate(main / main.max())}
        vertices += [(g, 10 * i) for i in range(n)]
        edges += [(g, 10 * i, 10 * j, float(matrix[i, j])) for i in range(n) for j in range(n) if i != j]
    found = graph.eigenvector_centrality(spark.createDataFrame(vertices, "g long, id long"),
                                         spark.createDataFrame(edges, "g long, src long, dst long, w double"))
    got = {(r["g"], r["id"]): r["centrality"] for r in found.collect()}
    assert got == pytest.approx(want, abs=1e-8)
