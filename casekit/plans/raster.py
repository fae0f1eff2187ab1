"""Travel-time rasters: cheapest routes, cell centrality, smoothing and patches.

A raster holds a velocity per cell, ``(grid_id, i, j, value)``.  Moving to
one of the 8 neighbouring cells costs the step length (1 or sqrt 2) over
the mean velocity of both cells; cells with no velocity cannot be crossed.
Routes are found for a table of requests at once by relaxation over the
edge table, so many rasters and requests share each Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casekit.operators.graph import eigenvector_centrality, min_cost_relaxation, path_nodes
from casekit.operators.raster import (cell_i, cell_id, cell_j, gaussian_kernel, raster_convolve,
                                     raster_normalize, raster_patch, raster_to_edges,
                                     travel_time_edges)
from casekit.session import checkpoint


def _searches(requests: DataFrame) -> DataFrame:
    return requests.select(F.col("grid_id").alias("g"), "from_i", "from_j", "to_i", "to_j",
                           cell_id(F.col("from_i"), F.col("from_j")).alias("search"),
                           cell_id(F.col("to_i"), F.col("to_j")).alias("target"))


def _relaxed(cells: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    edges = travel_time_edges(raster_to_edges(cells))
    req = checkpoint(_searches(requests))
    sources = req.select("g", "search", F.col("search").alias("node")).distinct()
    return req, min_cost_relaxation(edges, sources)


def cheapest_routes(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Least travel time and its hop count per request; null when unreachable.

    ``requests``: ``(grid_id, from_i, from_j, to_i, to_j)``.  Among routes of
    equal time the one with fewest hops is reported.
    """
    req, best = _relaxed(cells, requests)
    found = req.join(best.select("g", "search", F.col("node").alias("target"), "cost", "hops"),
                     ["g", "search", "target"], "left")
    return found.select(F.col("g").alias("grid_id"), "from_i", "from_j", "to_i", "to_j",
                        "cost", F.col("hops").cast("int").alias("hops"))


def route_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Ordered cells ``(grid_id, from_i, from_j, to_i, to_j, step, i, j)`` of each cheapest route.

    Requests whose target cannot be reached have no rows.
    """
    req, best = _relaxed(cells, requests)
    targets = req.select("g", "search", F.col("target").alias("node"), "target").join(
        best.select("g", "search", "node"), ["g", "search", "node"], "left_semi")
    steps = path_nodes(best.select("g", "search", "node", "parent"), targets)
    out = steps.join(req.select("g", "search", "target", "from_i", "from_j", "to_i", "to_j")
                     .distinct(), ["g", "search", "target"])
    return out.select(F.col("g").alias("grid_id"), "from_i", "from_j", "to_i", "to_j", "step",
                      cell_i(F.col("node")).alias("i"), cell_j(F.col("node")).alias("j"))


def cell_centrality(cells: DataFrame) -> DataFrame:
    """Eigenvector centrality of every cell over velocity-weighted neighbour edges."""
    edges = raster_to_edges(cells).select("g", "src", "dst", F.col("velocity").alias("w"))
    vertices = cells.select(F.col("grid_id").alias("g"), cell_id(F.col("i"), F.col("j")).alias("id"))
    c = eigenvector_centrality(vertices, edges)
    return c.select(F.col("g").alias("grid_id"), cell_i(F.col("id")).alias("i"),
                    cell_j(F.col("id")).alias("j"), "centrality")


def smoothed_normalized(cells: DataFrame, radius: int = 2) -> DataFrame:
    """Gaussian smoothing with zero padding, then division by each grid's maximum."""
    smooth = raster_convolve(cells, gaussian_kernel(radius, 2.0, 2.0))
    return raster_normalize(smooth, "smoothed", "normalized")


def patched_cells(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Cells with listed cells and rectangles overwritten, later updates winning."""
    return raster_patch(cells, updates)
