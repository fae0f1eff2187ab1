"""Raster tables ``(grid_id, i, j, value)``: edges, smoothing, scaling and patches.

A raster is kept long, one row per cell, so many rasters of any size sit
in one table and every operation is a join or an aggregate keyed by grid
and cell.  Neighbourhood operations copy each cell to the cells it
affects (a fixed, small set of offsets) and aggregate at the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEIGHBOURS_8 = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1) if (di, dj) != (0, 0)]
_NEIGHBOURS_4 = [(-1, 0), (1, 0), (0, -1), (0, 1)]


def cell_id(i: Column, j: Column) -> Column:
    """One long per cell: row in the high 32 bits, column in the low ones."""
    return F.shiftleft(i.cast("long"), 32) + j.cast("long")


def cell_i(node: Column) -> Column:
    return F.shiftright(node, 32)


def cell_j(node: Column) -> Column:
    return node.bitwiseAND(F.lit(0xFFFFFFFF))


def _offset_array(offsets: list[tuple[int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a, b in offsets])


def raster_to_edges(cells: DataFrame, links: int = 8, grid: str = "grid_id",
                    value: str = "value") -> DataFrame:
    """Directed edges to the 4 or 8 in-bounds neighbours of every cell.

    Returns ``(g, src, dst, length, velocity)`` with node ids from
    :func:`cell_id`; length is 1 or sqrt(2), velocity the mean of both
    ends' values.
    """
    offsets = _NEIGHBOURS_8 if links == 8 else _NEIGHBOURS_4
    src = cells.select(F.col(grid).alias("g"), "i", "j", F.col(value).alias("v"),
                       F.explode(_offset_array(offsets)).alias("o"))
    src = src.select("g", "i", "j", "v", (F.col("i") + F.col("o.di")).alias("ti"),
                     (F.col("j") + F.col("o.dj")).alias("tj"))
    dst = cells.select(F.col(grid).alias("g"), F.col("i").alias("ti"), F.col("j").alias("tj"),
                       F.col(value).alias("tv"))
    e = src.join(dst, ["g", "ti", "tj"])
    diagonal = (F.col("ti") != F.col("i")) & (F.col("tj") != F.col("j"))
    return e.select("g", cell_id(F.col("i"), F.col("j")).alias("src"),
                    cell_id(F.col("ti"), F.col("tj")).alias("dst"),
                    F.when(diagonal, F.lit(math.sqrt(2))).otherwise(F.lit(1.0)).alias("length"),
                    ((F.col("v") + F.col("tv")) / 2).alias("velocity"))


def travel_time_edges(edges: DataFrame) -> DataFrame:
    """Edge cost = length / velocity; edges without positive velocity are impassable."""
    return edges.where(F.col("velocity") > 0).select(
        "g", "src", "dst", (F.col("length") / F.col("velocity")).alias("cost"))


def gaussian_kernel(radius: int = 2, sx: float = 2.0, sy: float = 2.0) -> list[tuple[int, int, float]]:
    """Offsets within +-radius with weights exp(-di^2/sx - dj^2/sy), summing to 1."""
    raw = [(di, dj, math.exp(-di * di / sx - dj * dj / sy))
           for di in range(-radius, radius + 1) for dj in range(-radius, radius + 1)]
    total = sum(w for _, _, w in raw)
    return [(di, dj, w / total) for di, dj, w in raw]


def raster_convolve(cells: DataFrame, kernel: list[tuple[int, int, float]],
                    grid: str = "grid_id", value: str = "value", out: str = "smoothed"
                    ) -> DataFrame:
    """Same-size convolution with zero padding: out(i, j) = sum w * value(i+di, j+dj).

    Each cell sends its weighted value to the cells that read it, the sums
    are taken per target (partially before the shuffle), and only targets
    that are cells of the raster are kept.
    """
    k = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"), F.lit(w).alias("w"))
                  for di, dj, w in kernel])
    sent = cells.select(F.col(grid).alias("g"), "i", "j", F.col(value).alias("v"),
                        F.explode(k).alias("k")).select(
        "g", (F.col("i") - F.col("k.di")).alias("i"), (F.col("j") - F.col("k.dj")).alias("j"),
        (F.col("v") * F.col("k.w")).alias("part"))
    sums = sent.groupBy("g", "i", "j").agg(F.sum("part").alias(out))
    return cells.select(F.col(grid).alias("g"), "i", "j").join(sums, ["g", "i", "j"], "left").select(
        F.col("g").alias(grid), "i", "j", F.coalesce(F.col(out), F.lit(0.0)).alias(out))


def raster_normalize(cells: DataFrame, col: str, out: str, grid: str = "grid_id",
                     by: str = "max") -> DataFrame:
    """Divide each grid's values by its maximum (or population deviation); 0 if that is 0."""
    stat = F.max(col) if by == "max" else F.stddev_pop(col)
    per = cells.groupBy(grid).agg(stat.alias("_s"))
    return cells.join(per, grid).withColumn(
        out, F.when(F.col("_s") != 0, F.col(col) / F.col("_s")).otherwise(F.lit(0.0))).drop("_s")


def raster_patch(cells: DataFrame, updates: DataFrame, grid: str = "grid_id",
                 value: str = "value") -> DataFrame:
    """Overwrite cells covered by updates; later updates win.

    ``updates``: ``(grid_id, i0, i1, j0, j1, value, seq)`` with half-open
    rectangles ``i0 <= i < i1, j0 <= j < j1`` (a single cell is a 1 x 1
    rectangle).  Rectangles are clipped to their grid's extent and expanded
    to cells, the update with the largest ``seq`` wins per cell, and a left
    join keeps uncovered cells.
    """
    extent = cells.groupBy(grid).agg(F.min("i").alias("lo_i"), F.max("i").alias("hi_i"),
                                     F.min("j").alias("lo_j"), F.max("j").alias("hi_j"))
    rects = updates.join(extent, grid).select(
        grid, F.greatest("i0", "lo_i").alias("i0"), F.least("i1", F.col("hi_i") + 1).alias("i1"),
        F.greatest("j0", "lo_j").alias("j0"), F.least("j1", F.col("hi_j") + 1).alias("j1"),
        value, "seq")
    rects = rects.where((F.col("i1") > F.col("i0")) & (F.col("j1") > F.col("j0")))
    covered = rects.select(
        F.col(grid).alias("g"), F.explode(F.sequence("i0", F.col("i1") - 1)).alias("i"),
        "j0", "j1", F.col(value).alias("nv"), "seq")
    covered = covered.select("g", "i", F.explode(F.sequence("j0", F.col("j1") - 1)).alias("j"),
                             "nv", "seq")
    last = covered.groupBy("g", "i", "j").agg(F.max_by(F.struct("nv"), "seq").alias("u"))
    out = cells.select(F.col(grid).alias("g"), "i", "j", F.col(value).alias("v")).join(
        last, ["g", "i", "j"], "left")
    return out.select(F.col("g").alias(grid), "i", "j",
                      F.when(F.col("u").isNotNull(), F.col("u.nv")).otherwise(F.col("v"))
                      .alias(value))
