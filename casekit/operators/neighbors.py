"""Exact k-nearest neighbours over a few features, and neighbour cleaning.

Exact neighbour search without comparing every pair:

1. Rows with identical feature vectors are collapsed to one *point*; each
   point keeps only its k+1 smallest row ids (a row's k neighbours can
   never include a row of a point beyond that point's first k+1 ids).  The
   per-point row_number filter runs as a group limit before the shuffle,
   so a point shared by a third of all rows stays cheap.
2. Points are bucketed into grid cells of side ``s``.  Each unresolved
   point looks at its own and adjacent cells; every point within distance
   ``s`` is guaranteed to be among those candidates.  A point is resolved
   once its (k+1)-th nearest candidate row lies within ``s``; the others
   retry with ``s`` doubled.
3. Each row takes its point's first k+1 rows in (distance, id) order,
   drops itself and keeps k.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casekit.session import checkpoint

# Each probe looks at the 3^d cells around it, so the grid search is only
# used for a handful of features.
MAX_GRID_DIMS = 6


def _dist(xs: list[str], ys: list[str]):
    total = F.lit(0.0)
    for a, b in zip(xs, ys):
        total = total + (F.col(a) - F.col(b)) * (F.col(a) - F.col(b))
    return F.sqrt(total)


def nearest_neighbors(df: DataFrame, id_col: str, cols: list[str], k: int,
                      max_rounds: int = 64) -> DataFrame:
    """The k nearest other rows of every row by Euclidean distance.

    Ties in distance go to the smaller id.  Rows with a null feature are
    ignored.  Returns ``(id, nbr, dist, rank)`` with rank 1..k.
    """
    d = len(cols)
    if d > MAX_GRID_DIMS:
        raise ValueError(f"exact grid search covers at most {MAX_GRID_DIMS} features, got {d}; "
                         "use vector_neighbors for more")
    xs = [f"x{i}" for i in range(d)]
    rows = df.select(F.col(id_col).alias("id"),
                     *[F.col(c).cast("double").alias(x) for c, x in zip(cols, xs)])
    cond = F.lit(True)
    for x in xs:
        cond = cond & F.col(x).isNotNull() & ~F.isnan(x)
    rows = rows.where(cond)

    w = Window.partitionBy(*xs).orderBy("id")
    heads = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k + 1).drop("_r")
    heads = checkpoint(heads)

    ext = rows.agg(*[F.min(x).alias(f"lo{i}") for i, x in enumerate(xs)],
                   *[F.max(x).alias(f"hi{i}") for i, x in enumerate(xs)],
                   F.count("*").alias("n")).first()
    if not ext["n"]:
        return rows.sparkSession.createDataFrame([], "id long, nbr long, dist double, rank int")
    span = max(ext[f"hi{i}"] - ext[f"lo{i}"] for i in range(d))
    n_points = heads.select(*xs).distinct().count()
    s = span / max(1.0, n_points ** (1.0 / d)) if span > 0 else 1.0
    s = max(s, 1e-9)
    diameter = span * math.sqrt(d)

    offsets = F.array(*[F.array(*[F.lit(v) for v in o])
                        for o in itertools.product((-1, 0, 1), repeat=d)])
    ys = [f"y{i}" for i in range(d)]
    pending = checkpoint(heads.select(*xs).distinct())
    solved = []
    for _ in range(max_rounds):
        last = s >= diameter
        cells_q = heads.select(*[F.col(x).alias(y) for x, y in zip(xs, ys)],
                               F.col("id").alias("nbr"),
                               *[F.floor(F.col(x) / F.lit(s)).alias(f"c{i}")
                                 for i, x in enumerate(xs)])
        probe = pending.select(*xs, F.explode(offsets).alias("_o")).select(
            *xs, *[(F.floor(F.col(x) / F.lit(s)) + F.col("_o")[i]).alias(f"c{i}")
                   for i, x in enumerate(xs)])
        cand = probe.join(cells_q, [f"c{i}" for i in range(d)])
        cand = cand.select(*xs, "nbr", _dist(xs, ys).alias("dist"))
        wp = Window.partitionBy(*xs).orderBy("dist", "nbr")
        top = cand.withColumn("rank", F.row_number().over(wp)).where(F.col("rank") <= k + 1)
        top = checkpoint(top)
        stats = top.groupBy(*xs).agg(F.count("*").alias("c"), F.max("dist").alias("dmax"))
        ok = stats.where(F.lit(last) | ((F.col("c") == k + 1) & (F.col("dmax") <= F.lit(s))))
        done = top.join(ok.select(*xs), xs, "left_semi")
        solved.append(done)
        pending = checkpoint(pending.join(ok.select(*xs), xs, "left_anti"))
        if last or pending.isEmpty():
            break
        s *= 2
    else:
        raise RuntimeError("nearest_neighbors did not resolve every point")

    lists = solved[0]
    for extra in solved[1:]:
        lists = lists.unionByName(extra)
    joined = rows.join(lists.withColumnRenamed("rank", "_pr"), xs).where(F.col("nbr") != F.col("id"))
    wr = Window.partitionBy("id").orderBy("_pr")
    return joined.withColumn("rank", F.row_number().over(wr)).where(F.col("rank") <= k).select(
        "id", "nbr", "dist", F.col("rank").cast("int").alias("rank"))


def neighbour_disagreement(df: DataFrame, id_col: str, cols: list[str], label: str,
                           k: int = 3, min_disagree: int | None = None) -> DataFrame:
    """Edited-nearest-neighbour cleaning (Wilson 1972).

    For each row, counts neighbours among its k nearest whose ``label``
    differs; a row is dropped when that count reaches ``min_disagree``
    (default: a majority of k).  Returns ``(id, label, n_disagree, kept)``.
    """
    need = min_disagree if min_disagree is not None else k // 2 + 1
    nn = nearest_neighbors(df, id_col, cols, k)
    lab = df.select(F.col(id_col).alias("id"), F.col(label).alias("y"))
    votes = nn.join(lab, "id").join(lab.select(F.col("id").alias("nbr"), F.col("y").alias("ny")),
                                    "nbr")
    counts = votes.groupBy("id").agg(F.count_if(F.col("y") != F.col("ny")).alias("n_disagree"))
    return lab.join(counts, "id", "left").select(
        F.col("id").alias(id_col), F.col("y").alias(label),
        F.coalesce("n_disagree", F.lit(0)).cast("int").alias("n_disagree"),
        (F.coalesce("n_disagree", F.lit(0)) < need).alias("kept"))
