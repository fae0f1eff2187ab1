"""Quadtree, buffered leaf join and round-trip search against brute force in Python."""

from __future__ import annotations

import itertools
import math
import random

import pyarrow.parquet as pq
import pytest

from casekit.operators.quadtree import quadtree_buffer_join, quadtree_cells


def py_quadtree(pts, cap, max_depth):
    xs, ys = [p[1] for p in pts], [p[2] for p in pts]
    out = {}

    def split(key, box, members, depth):
        if len(members) <= cap or depth == max_depth:
            out[key] = (box, len(members))
            return
        x0, y0, x1, y1 = box
        mx, my = (x0 + x1) / 2, (y0 + y1) / 2
        kids = {0: [], 1: [], 2: [], 3: []}
        for m in members:
            kids[(2 if m[2] > my else 0) + (1 if m[1] > mx else 0)].append(m)
        boxes = {0: (x0, y0, mx, my), 1: (mx, y0, x1, my), 2: (x0, my, mx, y1), 3: (mx, my, x1, y1)}
        for d in range(4):
            split(key + str(d), boxes[d], kids[d], depth + 1)

    split("", (min(xs), min(ys), max(xs), max(ys)), pts, 0)
    return out


def places(folder):
    t = pq.read_table(f"{folder}/places.parquet", columns=["place_id", "longitude", "latitude"])
    return [(r["place_id"], r["longitude"], r["latitude"]) for r in t.to_pylist()]


@pytest.mark.parametrize("cap", [50, 7])
def test_quadtree_and_buffer_join(spark, sf001, cap):
    pts = places(sf001)
    df = spark.createDataFrame(pts, "id long, x double, y double")
    want = py_quadtree(pts, cap, 24)
    leaves = quadtree_cells(df, cap, 24)
    got = {r["quadkey"]: ((r["xmin"], r["ymin"], r["xmax"], r["ymax"]), r["n"])
           for r in leaves.collect()}
    assert got == want
    assert sum(n for _, n in want.values()) == len(pts)
    pairs = {(r["quadkey"], r["id"]) for r in quadtree_buffer_join(df, leaves, 0.2).collect()}
    brute = set()
    for key, ((x0, y0, x1, y1), _) in want.items():
        hx, hy = (x1 - x0) * 0.1, (y1 - y0) * 0.1
        for i, x, y in pts:
            if x0 - hx < x < x1 + hx and y0 - hy < y < y1 + hy:
                brute.add((key, i))
    assert pairs == brute


def test_quadtree_root_and_overfull(spark):
    # made-up points: three within capacity, then a stack of identical points
    small = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0), (3, 0.5, 0.5)],
                                  "id long, x double, y double")
    assert [(r["quadkey"], r["n"]) for r in quadtree_cells(small, 5).collect()] == [("", 3)]
    same = spark.createDataFrame([(i, 1.0, 1.0) for i in range(6)] + [(9, 0.0, 0.0)],
                                 "id long, x double, y double")
    leaves = {r["quadkey"]: (r["n"], r["overfull"]) for r in quadtree_cells(same, 2, 3).collect()}
    assert leaves["333"] == (6, True)
    assert sum(n for n, _ in leaves.values()) == 7


def test_route_cells_for_two_targets_of_one_origin(spark):
    # made-up 3 x 3 raster with a slow centre; two requests share the origin
    from casekit.plans.raster import cheapest_routes, route_cells

    cells = spark.createDataFrame([(1, i, j, 0.1 if (i, j) == (1, 1) else 1.0)
                                   for i in range(3) for j in range(3)],
                                  "grid_id long, i long, j long, value double")
    req = spark.createDataFrame([(1, 0, 0, 2, 2), (1, 0, 0, 0, 2)],
                                "grid_id long, from_i long, from_j long, to_i long, to_j long")
    costs = {(r["to_i"], r["to_j"]): (r["cost"], r["hops"]) for r in cheapest_routes(cells, req).collect()}
    assert costs[(0, 2)] == (2.0, 2)
    assert abs(costs[(2, 2)][0] - (2 + math.sqrt(2))) < 1e-9 and costs[(2, 2)][1] == 3
    routes = {}
    for r in route_cells(cells, req).collect():
        routes.setdefault((r["to_i"], r["to_j"]), []).append((r["step"], r["i"], r["j"]))
    assert [c[1:] for c in sorted(routes[(0, 2)])] == [(0, 0), (0, 1), (0, 2)]
    assert len(routes[(2, 2)]) == 4 and (1, 1) not in [c[1:] for c in routes[(2, 2)]]
