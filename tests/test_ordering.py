"""Ranks and quantiles where half of all rows share one value."""

from __future__ import annotations

import numpy as np
import pandas as pd

from casekit.operators.ordering import average_ranks, exact_quantiles, sorted_ordinal, value_positions


def test_ranks_and_quantiles_with_a_frequent_value(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 3000), "v": rng.normal(size=3000).round(2), "i": range(3000)})
    rows.loc[rng.random(3000) < 0.5, "v"] = 0.25
    df = spark.createDataFrame(rows)
    ranks = average_ranks(df, "g", "v", "r").toPandas().sort_values("i")["r"].to_numpy()
    assert np.allclose(ranks, rows.groupby("g")["v"].rank())
    found = exact_quantiles(df, "g", "v", [0.1, 0.5, 0.99]).toPandas().set_index("g").sort_index()
    assert np.allclose(found, rows.groupby("g")["v"].quantile([0.1, 0.5, 0.99]).unstack())
    assert value_positions(df, "g", "v").count() == len(rows[["g", "v"]].drop_duplicates())
    places = sorted_ordinal(df, ["v", "i"]).toPandas().sort_values("ordinal")
    assert places["ordinal"].tolist() == list(range(1, 3001))
    assert places["i"].tolist() == rows.sort_values(["v", "i"])["i"].tolist()
    assert sorted_ordinal(df.limit(0), ["v"]).count() == 0
