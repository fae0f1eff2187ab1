"""Hard negatives against a brute-force version."""

from __future__ import annotations

import math

import numpy as np
import pytest

from casekit.llm import negatives
from casekit.llm.negatives import bit_planes, hard_negatives, inner_products

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score double"


def brute_force(rows: list[tuple], anchors: list[int], k: int = 5) -> set[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label, *_ in rows
              if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor in anchors:
        if anchor not in usable:
            continue
        label, vector = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in usable.items()
                        if i != anchor and len(other) == len(vector))
        for positive, i in [(s, i) for s, i in scores if usable[i][0] == label][:k]:
            near = [(s, j) for s, j in scores if usable[j][0] != label and -80 * positive <= -100 * s <= -100 * positive]
            found |= {(anchor, i, rank, j, -positive, -s) for rank, (s, j) in enumerate(near[:k], 1)}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors around a few centres, with copies, nulls and odd components."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.2, (4, 19))
    vectors = [np.float32(centres[i % 4] + rng.normal(0, 0.05, 19)).tolist() for i in range(500)]
    vectors[100:160] = [vectors[100]] * 60
    made = [(3 * i, v, [i % 4, (i + 1) % 4][i % 5 == 0], "r", 0.0) for i, v in enumerate(vectors)]
    return made + [(2001, None, 1, None, None), (2002, vectors[1], None, None, None), (2004, [None] * 19, 1, None, None),
                   (2005, [math.inf] + vectors[2][1:], 1, None, None), (2007, [math.nan] * 19, 1, None, None),
                   (2008, vectors[3][:7], 1, None, None), (2010, vectors[3][:7], 2, None, None), (2011, [], 1, None, None),
                   (2012, [], 2, None, None), (2013, [0.0] * 19, 3, None, None), (2014, [-9000.5] * 19, 3, None, None),
                   (2016, [9000.5] * 19, 3, None, None)]


def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 64)
    vectors = spark.createDataFrame(rows + rows[:30], SCHEMA).repartition(4)  # with repeated rows
    found = hard_negatives(vectors, vectors.where("vec_id % 6 = 0 or vec_id > 2000"))
    want = brute_force(rows, [i for i, *_ in rows if i % 6 == 0 or i > 2000])
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 500


def test_empty_tables(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).isEmpty()
    assert hard_negatives(vectors, vectors.limit(0)).isEmpty()


def test_scores_are_exact_up_to_large_components():
    rng = np.random.default_rng(1)
    for size, most in ((3, 2), (8, 300), (65, 2**20)):
        rows, anchors = rng.integers(-most, most, (50, size)), rng.integers(-most, most, (9, size))
        assert (inner_products(bit_planes(rows), anchors) == rows @ anchors.T).all()
    with pytest.raises(OverflowError):
        inner_products(bit_planes(np.full((1, 8), 2**40)), np.full((1, 8), 2**40))
