"""Attach the result of a costly function, calling it once per distinct argument tuple.

The function stands for a slow or remote service that takes a batch of
argument tuples and returns one result per tuple.  Rows are reduced to
their distinct argument tuples (nulls are ordinary values), the function
runs on Arrow batches of those tuples inside the tasks, the results are
written to the shared folder once, and a null-safe join brings them back
to every row.  Writing the results before the join means a join retry or a
second use of the output never calls the service again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casekit.session import materialize


def _null_safe_on(left: DataFrame, right: DataFrame, args: list[str]):
    cond = None
    for a in args:
        c = left[a].eqNullSafe(right[a])
        cond = c if cond is None else cond & c
    return cond


def evaluate_distinct(tuples: DataFrame, fn: Callable[[pd.DataFrame], pd.Series], args: list[str],
                      out: str, out_type: str = "double") -> DataFrame:
    """Run ``fn`` over Arrow batches of ``tuples`` (already distinct) and add column ``out``."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tuples.schema.fields)
    schema = f"{fields}, `{out}` {out_type}"

    def call(batches):
        for pdf in batches:
            res = pdf.copy()
            res[out] = fn(pdf[args]) if len(pdf) else pd.Series([], dtype=float)
            yield res

    return tuples.mapInPandas(call, schema)


def batched_enrich(df: DataFrame, fn: Callable[[pd.DataFrame], pd.Series], args: list[str],
                   out: str, out_type: str = "double") -> DataFrame:
    """Every row of ``df`` with ``out = fn(args)``, evaluated once per distinct tuple."""
    tuples = df.select(*args).distinct()
    results = materialize(evaluate_distinct(tuples, fn, args, out, out_type), "enrich")
    r = results.select(*[F.col(a).alias(f"_k_{a}") for a in args], out)
    cond = None
    for a in args:
        c = df[a].eqNullSafe(r[f"_k_{a}"])
        cond = c if cond is None else cond & c
    return df.join(r, cond, "left").drop(*[f"_k_{a}" for a in args])


def memoized_enrich(df: DataFrame, fn: Callable[[pd.DataFrame], pd.Series], args: list[str],
                    out: str, memo: DataFrame | None, step: int, out_type: str = "double"
                    ) -> tuple[DataFrame, DataFrame]:
    """Enrich ``df`` reusing a memo table ``(args..., out, step)`` of known results.

    Only tuples missing from the memo are evaluated; they enter the memo
    tagged with ``step``.  The grown memo is written to the shared folder and
    returned with the enriched rows, so the next step starts from it.
    """
    tuples = df.select(*args).distinct()
    if memo is None:
        misses = tuples
    else:
        misses = tuples.join(memo.select(*args), _null_safe_on(tuples, memo, args), "left_anti")
    fresh = evaluate_distinct(misses, fn, args, out, out_type).withColumn("step", F.lit(step))
    grown = fresh if memo is None else memo.select(*args, out, "step").unionByName(fresh)
    grown = materialize(grown, "memo")
    r = grown.select(*[F.col(a).alias(f"_k_{a}") for a in args], out)
    cond = None
    for a in args:
        c = df[a].eqNullSafe(r[f"_k_{a}"])
        cond = c if cond is None else cond & c
    enriched = df.join(r, cond, "left").drop(*[f"_k_{a}" for a in args])
    return enriched, grown
