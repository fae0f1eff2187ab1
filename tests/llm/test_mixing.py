"""Sources of the mix come near their targets, however their words are spread over documents."""

from __future__ import annotations

import random

import pytest

from casekit.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("seed", [1, 7])
def test_targets_are_met_with_one_very_long_document(spark, seed):
    """Made-up sources: 9,000 short documents and one of a million words; a few long ones; equal ones."""
    rng = random.Random(seed)
    sizes = {"a": [1_000_000] + [rng.randint(20, 200) for _ in range(9000)],
             "b": [60_000, 50_000, 40_000] + [rng.randint(0, 300) for _ in range(5000)],
             "c": [100] * 5000, None: [rng.randint(1, 900) for _ in range(300)]}
    rows = [(source, size) for source, of_source in sizes.items() for size in of_source]
    docs = spark.createDataFrame([(i, "w " * size, source) for i, (source, size) in enumerate(rows)], SCHEMA)
    found = mix_sources(docs, seed=seed).collect()
    assert len(found) == len(rows)
    for source, of_source in sizes.items():
        own = [r for r in found if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
        assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in own)
        assert own[0]["source_size"] == sum(of_source)


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).isEmpty()
    rows = [(1, None, "a"), (2, "", None), (None, "one word more", "a"), (4, "x", "b"), (4, "x", "b")]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 5 and sum(r["size"] for r in found) == 5
