"""Batched enrichment calls the function once per distinct tuple; the file ledger
loads each file once across reruns."""

from __future__ import annotations

import os

import pandas as pd

from casekit.operators.enrich import batched_enrich, memoized_enrich


def test_batched_enrich_once_per_distinct_tuple(spark):
    calls = spark.sparkContext.accumulator(0)

    def slow_double(args: pd.DataFrame) -> pd.Series:
        calls.add(len(args))
        return args["a"].fillna(-1) * 2 + args["b"].fillna(0)

    rows = [(1, 1.0), (1, 1.0), (1, None), (1, None), (None, 2.0), (2, 2.0), (2, 2.0)] * 5
    df = spark.createDataFrame(rows, "a long, b double")
    out = batched_enrich(df, slow_double, ["a", "b"], "r")
    got = sorted((r["a"] if r["a"] is not None else -9, r["b"] or 0.0, r["r"]) for r in out.collect())
    assert len(got) == len(rows)
    out.count()
    assert calls.value == 4
    assert (1, 0.0, 2.0) in got and (-9, 2.0, 0.0) in got


def test_memoized_enrich_skips_known_tuples(spark):
    calls = spark.sparkContext.accumulator(0)

    def f(args: pd.DataFrame) -> pd.Series:
        calls.add(len(args))
        return args["a"].astype(float) + 0.5

    df = spark.createDataFrame([(i % 4, i) for i in range(20)], "a long, t long")
    _, memo = memoized_enrich(df.where("t < 5"), f, ["a"], "r", None, 1)
    assert calls.value == 4
    _, memo = memoized_enrich(df, f, ["a"], "r", memo, 2)
    assert calls.value == 4
    assert sorted((r["a"], r["step"]) for r in memo.collect()) == [(0, 1), (1, 1), (2, 1), (3, 1)]
