"""Shortest walks against all orders of their places, and tours that can't be planned."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from casekit.operators.tours import distances_m, exact_walk, near_shortest_walk


def length(d, walk) -> float:
    return float(sum(d[a, b] for a, b in zip(walk, walk[1:])))


def made_up_places(seed: int, n: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return distances_m(48 + rng.random(n) / 50, 11 + rng.random(n) / 50)


@pytest.mark.parametrize("end", [0, 6])
def test_exact_walk_beats_every_order(end):
    for seed in range(5):
        d = made_up_places(seed, 7)
        inner = [i for i in range(1, 7) if i != end]
        best = min(length(d, [0, *order, end]) for order in itertools.permutations(inner))
        assert math.isclose(length(d, [0, *exact_walk(d, inner, end), end]), best)


@pytest.mark.parametrize("end", [0, 13])
def test_long_walks_are_near_the_shortest(end):
    for seed in range(4):
        d = made_up_places(seed, 14)
        inner = [i for i in range(1, 14) if i != end]
        near, exact = (length(d, [0, *f(d, inner, end), end]) for f in (near_shortest_walk, exact_walk))
        assert exact - 1e-6 <= near <= 1.03 * exact
    angle = np.random.default_rng(1).permutation(60) * 2 * np.pi / 60  # on a circle, whose outline is the shortest way
    d = distances_m(np.sin(angle) / 100, np.cos(angle) / 100)
    assert length(d, [0, *near_shortest_walk(d, list(range(1, 60)), 0), 0]) <= 1.1 * 60 * d[d > 0].min()


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)
