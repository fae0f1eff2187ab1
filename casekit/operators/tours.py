"""Shortest walks through all places of a tour."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casekit.operators.spatial import EARTH_RADIUS_M

EXACT_PLACES = 16
RESTARTS = 24


def distances_m(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Great-circle distances in metres between all places, given in degrees."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    a = (np.sin((lat[:, None] - lat) / 2) ** 2
         + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def exact_walk(d: np.ndarray, inner: list[int], end: int) -> list[int]:
    """The shortest order of ``inner`` places on a walk from place 0 to ``end`` (Held and Karp 1962).

    The cheapest way to have seen a set of places and stand at one of them
    follows from those for the sets of one place less.
    """
    m = len(inner)
    between = d[np.ix_(inner, inner)]
    cost = np.full((1 << m, m), np.inf)
    cost[1 << np.arange(m), np.arange(m)] = d[0, inner]
    sets = np.arange(1 << m)
    sizes = np.bitwise_count(sets)
    for size in range(2, m + 1):
        of_size = sets[sizes == size]
        for j in range(m):
            seen = of_size[(of_size >> j & 1) == 1]
            cost[seen, j] = (cost[seen ^ (1 << j)] + between[:, j]).min(axis=1)
    seen = (1 << m) - 1
    at = int(np.argmin(cost[seen] + d[inner, end]))
    order = [at]
    while seen := seen ^ (1 << at):
        at = int(np.argmin(cost[seen] + between[:, at]))
        order.append(at)
    return [inner[j] for j in reversed(order)]


def improved(d: np.ndarray, walk: np.ndarray) -> np.ndarray:
    """Reverse stretches of a walk and move single places, its ends fixed, until neither shortens it."""
    while True:
        a, b = walk[:-1], walk[1:]
        legs = d[a, b]
        turned = np.triu(d[np.ix_(a, a)] + d[np.ix_(b, b)] - legs[:, None] - legs, k=1)
        inner = walk[1:-1]
        moved = (d[walk[:-2], walk[2:]] - legs[:-1] - legs[1:])[:, None] + d[np.ix_(inner, a)] + d[np.ix_(inner, b)] - legs
        rows = np.arange(len(inner))
        moved[rows, rows] = moved[rows, rows + 1] = 0  # the legs next to the place itself
        if min(turned.min(), moved.min()) > -1e-7:
            return walk
        if turned.min() <= moved.min():
            i, j = np.unravel_index(np.argmin(turned), turned.shape)
            walk = np.concatenate([walk[:i + 1], walk[j:i:-1], walk[j + 1:]])
        else:
            i, j = np.unravel_index(np.argmin(moved), moved.shape)
            rest = np.delete(walk, i + 1)
            walk = np.insert(rest, j + 1 if j <= i else j, walk[i + 1])


def near_shortest_walk(d: np.ndarray, inner: list[int], end: int) -> list[int]:
    """A short order of ``inner`` places: the best of several improved walks from different beginnings."""
    rng = np.random.default_rng(len(inner))
    best = None
    for _ in range(RESTARTS):
        walk = improved(d, np.array([0, *rng.permutation(inner), end]))
        length = d[walk[:-1], walk[1:]].sum()
        if best is None or length < best[0]:
            best = length, walk
    return best[1][1:-1].tolist()


def shortest_walks(stops: DataFrame) -> DataFrame:
    """The shortest walk through all places of each tour.

    ``stops`` has one row for each place of a tour: ``tour_id``, ``place_id``,
    ``latitude``, ``longitude``, ``is_start``, true for one place, and
    ``is_end``, true for at most one.  A walk without an end, or whose end is
    its start, returns to the start.  Walks of up to ``EXACT_PLACES`` places are
    the shortest there are; longer ones are near it.

    Returns ``tour_id``, ``n_places``, ``stop_order`` (the start first, each
    place once) and ``cost_m``, the length including any way back.
    """
    listed = stops.groupBy("tour_id").agg(F.array_sort(F.collect_list(F.struct(
        (~F.col("is_start")).alias("later"), "place_id", "latitude", "longitude", "is_end"))).alias("places"))

    def walked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tour, places in zip(batch["tour_id"], batch["places"]):
                d = distances_m(np.array([p["latitude"] for p in places]), np.array([p["longitude"] for p in places]))
                end = next((i for i, p in enumerate(places) if p["is_end"]), 0)
                inner = [i for i in range(1, len(places)) if i != end]
                if len(inner) > 1:
                    inner = (exact_walk if len(places) <= EXACT_PLACES else near_shortest_walk)(d, inner, end)
                walk = [0, *inner, end]
                order = [places[i]["place_id"] for i in (walk if end else walk[:-1])]
                rows.append((tour, len(places), order, float(d[walk[:-1], walk[1:]].sum())))
            yield pd.DataFrame(rows, columns=["tour_id", "n_places", "stop_order", "cost_m"])

    return listed.mapInPandas(walked, "tour_id long, n_places int, stop_order array<long>, cost_m double")
