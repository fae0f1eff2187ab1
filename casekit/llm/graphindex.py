"""A hierarchical navigable small-world graph over one shard of vectors.

Nodes are numbered so that those of higher layers come first: a layer is the
graph over the first so many nodes, held as one flat array of neighbour
numbers, with -1 for none.  Many points are searched for or added at a time.
"""

from __future__ import annotations

import io

import numpy as np

LINKS = 24
LAYER_RATIO = 16
TOP_NODES = 512
BATCH = 256
BUILD_WIDTH = 48


def normalised(vectors: np.ndarray) -> np.ndarray:
    """Vectors of one length whose angles order them as inner products do.

    One more component fills each vector up to the longest one's length.
    """
    squares = (vectors ** 2).sum(axis=1)
    most = squares.max(initial=0.0) or 1.0
    filled = np.concatenate([vectors, np.sqrt(np.maximum(0, most - squares))[:, None]], axis=1)
    return (filled / np.sqrt(most)).astype(np.float32)


def best(ids: np.ndarray, scores: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` entries of highest score of each row, highest first."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def search_layer(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                 width: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query by walking from its entries."""
    rows = np.arange(len(queries))
    last_seen = np.full((len(queries), len(points) + 1), -1, dtype=np.int32)
    ids = np.full((len(queries), width), -1)
    scores = np.full((len(queries), width), -np.inf, dtype=np.float32)
    unopened = np.zeros((len(queries), width), dtype=bool)
    found, active = entries, rows
    while len(active):
        column = np.arange(found.shape[1])
        new = (last_seen[active[:, None], found] < 0) & (found >= 0)
        last_seen[active[:, None], found] = column
        new &= last_seen[active[:, None], found] == column  # a node reached twice in one step counts once
        reached = np.where(new, np.einsum("rkd,rd->rk", points[found], queries[active]), -np.inf)
        every = np.concatenate([scores[active], reached], axis=1)
        order = np.argsort(-every, axis=1, kind="stable")[:, :width]
        ids[active] = np.take_along_axis(np.concatenate([ids[active], found], axis=1), order, 1)
        scores[active] = np.take_along_axis(every, order, 1)
        unopened[active] = np.take_along_axis(np.concatenate([unopened[active], new], axis=1), order, 1)
        active = rows[(unopened & np.isfinite(scores)).any(axis=1)]
        ranked = np.where(unopened[active], scores[active], -np.inf)
        opened = np.argsort(-ranked, axis=1, kind="stable")[:, :step]
        usable = np.isfinite(np.take_along_axis(ranked, opened, 1))
        unopened[active[:, None], opened] = False
        nodes = np.where(usable, np.take_along_axis(ids[active], opened, 1), -1)
        found = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), nodes.shape[1] * links.shape[1])
    return np.where(np.isfinite(scores), ids, -1), scores


def choose_links(points: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Choose neighbours in different directions: none that is nearer to a chosen one than to the node.

    ``ids`` are candidates, nearest first.  Places left over go to the nearest of the rest.
    """
    near = points[ids]
    between = near @ near.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, dtype=bool)
    for k in range(ids.shape[1]):
        hidden = (chosen & (between[:, k] > scores[:, k, None])).any(axis=1)
        chosen[:, k] = np.isfinite(scores[:, k]) & ~hidden & (chosen.sum(axis=1) < most)
    rank = np.where(np.isfinite(scores), np.where(chosen, 1, 0), -1)
    order = np.argsort(-rank, axis=1, kind="stable")[:, :most]
    picked = np.where(np.take_along_axis(rank, order, 1) >= 0, np.take_along_axis(ids, order, 1), -1)
    return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)


def connect(points: np.ndarray, links: np.ndarray, new: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
    """Link new nodes to their best candidates, and these back to them."""
    links[new] = choose_links(points, *best(ids, scores, 2 * LINKS), LINKS)
    source, target = np.repeat(new, LINKS), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    score = (points[source] * points[target]).sum(axis=1)
    order = np.lexsort((-score, target))
    source, target = source[order], target[order]
    touched, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    back = np.full((len(touched), LINKS), -1)
    kept = place < LINKS
    back[np.repeat(np.arange(len(touched)), count)[kept], place[kept]] = source[kept]
    back = np.where((back[:, :, None] == links[touched][:, None, :]).any(axis=2), -1, back)
    every = np.concatenate([links[touched], back], axis=1)
    near = np.where(every >= 0, np.einsum("rkd,rd->rk", points[every], points[touched]), -np.inf)
    links[touched] = choose_links(points, *best(every, near, every.shape[1]), LINKS)


def build(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Points and the neighbour arrays of all layers, the smallest layer first."""
    points = normalised(vectors)
    sizes = [len(points)]
    while sizes[-1] > TOP_NODES:
        sizes.append(max(TOP_NODES // 2, sizes[-1] // LAYER_RATIO))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + (BATCH if done else TOP_NODES)))
            among = points[new] @ points[new].T
            np.fill_diagonal(among, -np.inf)
            ids, scores = best(np.broadcast_to(new, among.shape), among, BUILD_WIDTH)
            if done:
                entries = descend(points, layers, points[new]) if layers else np.zeros((len(new), 1), dtype=int)
                entries = np.where(entries < done, entries, 0)
                old, old_scores = search_layer(points[:done], links[:done], points[new], entries, BUILD_WIDTH)
                ids, scores = np.concatenate([old, ids], axis=1), np.concatenate([old_scores, scores], axis=1)
            connect(points, links, new, ids, scores)
            done = new[-1] + 1
        layers.append(links)
    return points, layers


def descend(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int = 8) -> np.ndarray:
    """Entry nodes for the layer below ``layers``; the top layer is compared as a whole."""
    top = len(layers[0])
    scores = queries @ points[:top].T
    entries, _ = best(np.broadcast_to(np.arange(top), scores.shape), scores, width)
    for links in layers[1:]:
        entries, _ = search_layer(points[:len(links)], links, queries, entries, width)
    return entries


def search(points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """Numbers of about ``width`` nearest nodes of each query, with -1 for none."""
    flat = np.pad(queries, ((0, 0), (0, 1)))
    flat = (flat / np.maximum(1e-300, np.linalg.norm(flat, axis=1))[:, None]).astype(np.float32)
    found = [np.zeros((0, width), dtype=int)]
    for start in range(0, len(flat), BATCH):
        part = flat[start:start + BATCH]
        entries = descend(points, layers[:-1] or layers, part)
        found.append(search_layer(points, layers[-1], part, entries, width)[0])
    return np.concatenate(found)


def pack_arrays(**arrays: np.ndarray) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def unpack_arrays(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return {name: arrays[name] for name in arrays.files}
