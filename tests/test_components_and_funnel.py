"""Component labelling on long and wide graphs, and win probabilities at any size."""

from __future__ import annotations

import random

import numpy as np
import pytest

from casekit.operators.funnel import ab_win_probability
from casekit.operators.graph import connected_components


def test_shuffled_chain_and_star_are_one_component_each(spark):
    order = list(range(1000))
    random.Random(4).shuffle(order)
    edges = [*zip(order, order[1:]), *((1000, i) for i in range(1001, 2000))]
    found = connected_components(spark.range(2001), spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r["id"]: r["component"] for r in found} == {i: 0 if i < 1000 else 1000 if i < 2000 else i for i in range(2001)}


def exact_probability(a: int, b: int, c: int, d: int) -> float:
    """P(A > B) by summing both posteriors over a fine grid of rates."""
    x = (np.arange(2_000_000) + 0.5) / 2_000_000

    def density(yes: int, no: int) -> np.ndarray:
        log = yes * np.log(x) + no * np.log1p(-x)
        part = np.exp(log - log.max())
        return part / part.sum()

    one, two = density(a, b), density(c, d)
    return float((one * (np.cumsum(two) - two / 2)).sum())


@pytest.mark.parametrize("counts", [(22660, 190, 130, 0), (9000, 900, 8000, 850), (40, 60, 55, 45), (30000, 20000, 29900, 20100)])
def test_win_probability(spark, counts):
    a, b, c, d = counts
    funnel = spark.createDataFrame([("a", 1, a + b), ("a", 2, a), ("b", 1, c + d), ("b", 2, c)], "arm string, stage_no int, n long")
    found = ab_win_probability(funnel).first()["p_a_better"]
    assert found == pytest.approx(exact_probability(a, b, c, d), abs=1e-3)
