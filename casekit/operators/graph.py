"""Graph analytics on edge tables.

Graphs are plain DataFrames: vertices ``(id)`` and edges ``(src, dst)``,
optionally with a grouping column that keeps many small graphs apart.
Every algorithm is a loop of joins over the rows that changed in the last
round, with a reliable checkpoint per round so lineage stays short and a
lost executor only recomputes one round.  Each loop raises if it reaches
its round limit instead of returning a partial answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casekit.session import checkpoint, materialize


class NoConvergence(RuntimeError):
    """An iterative graph job reached its round limit."""


def symmetric_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, self loops removed, duplicates dropped."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    Each round, both ends of an edge learn each other's label, and so does the
    vertex that the end's own label names; every vertex also takes the label
    of its label.  Whole groups therefore merge at once, and a chain settles
    in about as many rounds as its length has binary digits.  Labels only
    decrease, so the loop ends by itself.

    Returns ``(id, component)``; isolated vertices are their own component.
    """
    adj = materialize(symmetric_edges(edges, src, dst), "components-edges")
    labels = materialize(
        vertices.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull())
        .distinct().select("id", F.col("id").alias("lab")), "components-labels")
    while True:
        ends = (adj.join(labels.select(F.col("id").alias("src"), F.col("lab").alias("own")), "src")
                .join(labels.select(F.col("id").alias("dst"), F.col("lab").alias("lab")), "dst")
                .where(F.col("lab") < F.col("own")))
        offers = ends.select(F.explode(F.array("src", "own")).alias("id"), "lab")
        hops = (labels.where(F.col("lab") != F.col("id")).select("id", F.col("lab").alias("via"))
                .join(labels.select(F.col("id").alias("via"), "lab"), "via").select("id", "lab"))
        none = F.lit(None).cast(labels.schema["lab"].dataType)
        merged = (labels.select("id", "lab", F.col("lab").alias("old"))
                  .unionByName(offers.unionByName(hops).withColumn("old", none))
                  .groupBy("id").agg(F.min("lab").alias("lab"), F.max("old").alias("old")))
        labels = materialize(merged, "components-labels")
        if labels.where(F.col("lab") != F.col("old")).isEmpty():
            return labels.select(F.col("id").alias(id_col), F.col("lab").alias("component"))


def bfs_levels(edges: DataFrame, roots: DataFrame, src: str = "src", dst: str = "dst",
               undirected: bool = False, max_rounds: int = 10_000) -> DataFrame:
    """Breadth-first levels from many roots at once.

    ``roots`` has columns ``(root, node)``: one search starts at ``node`` and
    is labelled ``root`` (several searches may share a graph).  Returns
    ``(root, node, depth, parent)``: the minimum hop count from the root and
    the smallest-id neighbour one level closer; the root itself has depth 0
    and a null parent.

    Each round joins only the newest level to the edges.  On an undirected
    graph a neighbour of level k lies in level k-1, k or k+1, so new nodes
    are found by an anti-join against the last two levels; a directed graph
    checks against everything visited so far.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull())
    if undirected:
        e = symmetric_edges(e)
    e = checkpoint(e.distinct())
    level = checkpoint(roots.select("root", "node").distinct().select(
        "root", "node", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent")))
    levels = [level]
    visited = level.select("root", "node")
    previous = None
    for depth in range(1, max_rounds + 1):
        reached = level.join(e, level["node"] == e["src"]).select(
            "root", F.col("dst").alias("node"), F.col("src").alias("parent"))
        reached = reached.groupBy("root", "node").agg(F.min("parent").alias("parent"))
        if undirected:
            seen = level.select("root", "node")
            if previous is not None:
                seen = seen.unionByName(previous.select("root", "node"))
        else:
            seen = visited
        fresh = reached.join(seen, ["root", "node"], "left_anti").select(
            "root", "node", F.lit(depth).alias("depth"), "parent")
        fresh = checkpoint(fresh)
        if fresh.isEmpty():
            return _union_all(levels)
        levels.append(fresh)
        previous, level = level, fresh
        if not undirected:
            visited = checkpoint(visited.unionByName(fresh.select("root", "node")))
    raise NoConvergence(f"bfs_levels exceeded {max_rounds} levels")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _longer(arm: Column, hops: Column | int) -> Column:
    """``arm`` with ``hops`` more edges between its node and its end."""
    return F.struct((arm["hops"] + hops).alias("hops"), arm["back"].alias("back"))


def _hanging_arms(up: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take leaves off a graph in which every node points at one node, until none is left.

    ``up`` holds ``(id, up)``, ``up`` being ``id`` itself at a root.  An arm is
    the way from a node down to the farthest node of one branch, as hops and
    the negated end, so that the largest arm is the longest with the smallest
    end.  Returns every arm of every node ``(id, arm)`` and the nodes that
    remain, roots and cycles, with their longest arm ``(id, up, arm)``.
    """
    own = F.struct(F.lit(0).cast("long").alias("hops"), (-F.col("id")).alias("back"))
    arms = [up.select("id", own.alias("arm"))]
    left = checkpoint(up.select("id", "up", own.alias("arm")))
    while True:
        inner = left.where("up != id").select(F.col("up").alias("id"), F.lit(True).alias("inner")).distinct()
        marked = left.join(inner, "id", "left")
        sent = checkpoint(marked.where("inner is null and up != id").select(
            F.col("up").alias("id"), _longer(F.col("arm"), 1).alias("arm")))
        if sent.isEmpty():
            return _union_all(arms), left
        arms.append(sent)
        longest = sent.groupBy("id").agg(F.max("arm").alias("new"))
        left = checkpoint(marked.where("inner or up = id").join(longest, "id", "left").select(
            "id", "up", F.greatest("arm", "new").alias("arm")))


def _across_cycles(ring: DataFrame) -> DataFrame:
    """For every node of a cycle, its longest arm and the best one up to half the cycle ahead.

    ``ring`` holds ``(root, id, up, arm)``.  The nodes ahead are covered in
    steps of 1, 2, 4 and so on, so a cycle of any length takes few rounds.
    Returns ``(root, one, two)``.
    """
    half = ring.groupBy("root").agg(F.floor(F.count("*") / 2).alias("half")).where("half > 0")
    ring = checkpoint(ring.join(half, "root"))
    widest = ring.agg(F.max("half")).first()[0] or 0
    none = F.lit(None).cast(ring.schema["arm"].dataType)
    jumps = ring.select("id", F.col("up").alias("to"), F.col("arm").alias("best"))
    walks = ring.select("root", "half", F.col("arm").alias("one"), F.col("up").alias("at"),
                        F.lit(1).cast("long").alias("gone"), none.alias("two"))
    for k in range(int(widest).bit_length()):
        step = 1 << k
        takes = F.col("half").bitwiseAND(F.lit(step)) != 0
        walks = checkpoint(walks.join(jumps, walks["at"] == jumps["id"]).select(
            "root", "half", "one", F.when(takes, F.col("to")).otherwise(F.col("at")).alias("at"),
            (F.col("gone") + F.when(takes, step).otherwise(0)).alias("gone"),
            F.when(takes, F.greatest("two", _longer(F.col("best"), F.col("gone")))).otherwise(F.col("two")).alias("two")))
        ahead = jumps.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("best").alias("further"))
        jumps = checkpoint(jumps.join(ahead, "to").select(
            "id", F.col("next").alias("to"), F.greatest("best", _longer(F.col("further"), step)).alias("best")))
    return walks.select("root", "one", "two")


def tree_diameter(vertices_component: DataFrame, edges: DataFrame) -> DataFrame:
    """Longest shortest path of every component with an edge, where each node has one parent at most.

    ``vertices_component`` holds ``(id, component)`` from
    :func:`connected_components`; ``edges`` holds ``(src, dst)``, parent and
    child, with whole-number ids.  Of several parents the smallest counts.
    Edges without direction: two nodes that are each other's parent share one.

    A component is a tree, or a single cycle with trees on it.  The longest
    path either turns at a node, joining its two longest arms, or runs along
    the shorter side of the cycle between the arms of two of its nodes.  Of
    equally long paths the one with the smallest ends is reported.

    Returns ``(tree_id, n_members, diameter_hops, end_a, end_b)``.
    """
    comp = vertices_component.select("id", F.col("component").alias("root"))
    parents = edges.where("src is not null and src != dst").groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("up"))
    up = checkpoint(comp.join(parents, "id", "left").select("id", F.coalesce("up", "id").alias("up")))
    arms, ring = _hanging_arms(up)
    first = checkpoint(arms.groupBy("id").agg(F.max("arm").alias("one")))
    second = arms.join(first, "id").where(F.col("arm") != F.col("one")).groupBy("id").agg(
        F.first("one").alias("one"), F.max("arm").alias("two"))
    paths = second.join(comp, "id").select("root", "one", "two").unionByName(_across_cycles(ring.join(comp, "id")))
    ends = (-F.col("one.back"), -F.col("two.back"))
    longest = paths.select("root", F.struct(
        (F.col("one.hops") + F.col("two.hops")).alias("hops"), (-F.least(*ends)).alias("a"),
        (-F.greatest(*ends)).alias("b")).alias("path")).groupBy("root").agg(F.max("path").alias("path"))
    sizes = comp.groupBy("root").agg(F.count("*").alias("n_members"))
    return longest.join(sizes, "root").select(
        F.col("root").alias("tree_id"), "n_members", F.col("path.hops").cast("int").alias("diameter_hops"),
        (-F.col("path.a")).alias("end_a"), (-F.col("path.b")).alias("end_b"))


def min_cost_relaxation(edges: DataFrame, sources: DataFrame, max_rounds: int = 10_000,
                        tolerance: float = 1e-12) -> DataFrame:
    """Single-source least-cost paths for many searches at once.

    ``edges``: ``(g, src, dst, cost)`` with non-negative cost, where ``g``
    keeps separate graphs apart; ``sources``: ``(g, search, node)``.
    Bellman-Ford style relaxation that only pushes nodes whose best
    ``(cost, hops)`` improved in the last round.  Returns
    ``(g, search, node, cost, hops, parent)``; ties in cost go to fewer hops,
    then to the smaller parent id.
    """
    e = checkpoint(edges.select("g", "src", "dst", "cost").where(F.col("cost").isNotNull()))
    best = checkpoint(sources.select(
        "g", "search", "node", F.lit(0.0).alias("cost"), F.lit(0).alias("hops"),
        F.lit(None).cast("long").alias("parent")))
    changed = best
    for _ in range(max_rounds):
        offers = changed.join(e, (changed["g"] == e["g"]) & (changed["node"] == e["src"])).select(
            changed["g"], "search", F.col("dst").alias("node"),
            (changed["cost"] + e["cost"]).alias("cost"), (F.col("hops") + 1).alias("hops"),
            F.col("src").alias("parent"))
        offer = offers.groupBy("g", "search", "node").agg(
            F.min(F.struct("cost", "hops", "parent")).alias("o")).select(
            "g", "search", "node", "o.cost", "o.hops", "o.parent")
        cur = best.select("g", "search", "node", F.col("cost").alias("c0"),
                          F.col("hops").alias("h0"))
        better = offer.join(cur, ["g", "search", "node"], "left").where(
            F.col("c0").isNull() | (F.col("cost") < F.col("c0") - tolerance) |
            ((F.abs(F.col("cost") - F.col("c0")) <= tolerance) & (F.col("hops") < F.col("h0"))))
        changed = checkpoint(better.select("g", "search", "node", "cost", "hops", "parent"))
        if changed.isEmpty():
            return best
        best = checkpoint(best.join(changed.select("g", "search", "node"),
                                    ["g", "search", "node"], "left_anti").unionByName(changed))
    raise NoConvergence(f"min_cost_relaxation did not settle in {max_rounds} rounds")


def path_nodes(parents: DataFrame, targets: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Walk parent pointers back from each target to its search source.

    ``parents``: ``(g, search, node, parent)``; ``targets``: ``(g, search, node)``
    plus any columns that tell targets of one search apart (they are carried
    along).  Returns those key columns with ``step`` (0 at the source) and
    ``node``.
    """
    keys = ["g", "search"] + [c for c in targets.columns if c not in ("g", "search", "node")]
    p = checkpoint(parents.select("g", "search", "node", "parent"))
    cur = targets.select(*keys, "node", F.lit(0).alias("back"))
    found = [cur]
    for _ in range(max_rounds):
        nxt = cur.join(p, ["g", "search", "node"]).where(F.col("parent").isNotNull()).select(
            *keys, F.col("parent").alias("node"), (F.col("back") + 1).alias("back"))
        nxt = checkpoint(nxt)
        if nxt.isEmpty():
            walked = _union_all(found)
            total = walked.groupBy(*keys).agg(F.max("back").alias("n"))
            return walked.join(total, keys).select(
                *keys, (F.col("n") - F.col("back")).cast("int").alias("step"), "node")
        found.append(nxt)
        cur = nxt
    raise NoConvergence("path_nodes exceeded its round limit")


# Graphs of at most this many edges are solved whole, many of them in one task.
SMALL_GRAPH_EDGES = 1 << 17
TASK_EDGES = 1 << 19


def eigenvector_centrality(vertices: DataFrame, edges: DataFrame, tol: float = 1e-10,
                           max_rounds: int = 500, steps_per_round: int = 10) -> DataFrame:
    """Principal eigenvector of A + I per graph, scaled so each graph's max is 1.

    ``vertices``: ``(g, id)``; ``edges``: ``(g, src, dst, w)`` between them, listed in
    both directions for a symmetric matrix.  Power iteration; adding the
    identity (as a self loop per vertex) keeps bipartite graphs (such as grids)
    from oscillating.  Small graphs are iterated side by side within tasks,
    large ones spread by their edges.  Iteration stops when no value moved by
    more than ``tol`` over a round of steps.  Returns ``(g, id, centrality)``.
    """
    vertices = vertices.where(F.col("g").isNotNull() & F.col("id").isNotNull())
    loops = vertices.select("g", F.col("id").alias("src"), F.col("id").alias("dst"),
                            F.lit(1.0).alias("w"))
    e = checkpoint(edges.select("g", "src", "dst", "w").where("w IS NOT NULL").unionByName(loops))
    sizes = e.groupBy("g").agg(F.count("*").alias("n"))
    large = checkpoint(sizes.where(F.col("n") > SMALL_GRAPH_EDGES).select("g"))
    small = _settled_in_tasks(e.join(large, "g", "left_anti"), tol, max_rounds, steps_per_round)
    if large.isEmpty():
        return small
    return small.unionByName(_settled_by_joins(vertices.join(large, "g", "left_semi"), e.join(large, "g", "left_semi"),
                                               tol, max_rounds, steps_per_round))


def _settled_in_tasks(e: DataFrame, tol: float, max_rounds: int, steps_per_round: int) -> DataFrame:
    """Power iteration over whole graphs, about ``TASK_EDGES`` edges at a time."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        graphs, graph_names = pd.factorize(rows["g"])
        ids, names = pd.factorize(pd.concat([rows["src"], rows["dst"]]))
        nodes, ends = np.unique(np.tile(graphs, 2) * len(names) + ids, return_inverse=True)
        src, dst, w = ends[:len(rows)], ends[len(rows):], rows["w"].to_numpy()
        _, first, graph = np.unique(nodes // len(names), return_index=True, return_inverse=True)
        x, moved = np.ones(len(nodes)), np.inf
        for _ in range(max_rounds):
            y = x
            for _ in range(steps_per_round):
                y = np.bincount(dst, y[src] * w, len(nodes))
            top = np.maximum.reduceat(y, first)[graph]
            y = np.divide(y, top, out=np.ones(len(nodes)), where=top > 0)
            x, moved = y, np.abs(y - x).max()
            if moved <= tol:
                break
        return pd.DataFrame({"g": graph_names[graph], "id": names[nodes % len(names)], "centrality": x,
                             "settled": moved <= tol})

    tasks = -(-e.count() // TASK_EDGES) or 1
    types = {name: e.schema[name].dataType.simpleString() for name in ("g", "src")}
    found = checkpoint(e.groupBy(F.pmod(F.xxhash64("g"), F.lit(tasks))).applyInPandas(
        settle, f"g {types['g']}, id {types['src']}, centrality double, settled boolean"))
    if not found.where("NOT settled").isEmpty():
        raise NoConvergence(f"eigenvector_centrality did not settle in {max_rounds} rounds")
    return found.drop("settled")


def _settled_by_joins(vertices: DataFrame, e: DataFrame, tol: float, max_rounds: int, steps_per_round: int) -> DataFrame:
    """Power iteration where each multiplication is one join and one sum over the edges.

    Several run per round before the vector is rescaled, checkpointed and
    compared with the last round.
    """
    e = checkpoint(e)
    x = checkpoint(vertices.select("g", "id", F.lit(1.0).alias("x")))
    for _ in range(max_rounds):
        y = x
        for _ in range(steps_per_round):
            y = y.join(e, (y["g"] == e["g"]) & (y["id"] == e["src"])).groupBy(
                y["g"], F.col("dst").alias("id")).agg(F.sum(F.col("x") * F.col("w")).alias("x"))
        top = y.groupBy("g").agg(F.max("x").alias("m"))
        y = checkpoint(y.join(top, "g").select(
            "g", "id", F.when(F.col("m") > 0, F.col("x") / F.col("m")).otherwise(F.lit(1.0))
            .alias("x")))
        moved = y.alias("n").join(x.alias("o"), ["g", "id"]).agg(
            F.max(F.abs(F.col("n.x") - F.col("o.x")))).first()[0]
        x = y
        if moved is None or moved <= tol:
            return x.withColumnRenamed("x", "centrality")
    raise NoConvergence(f"eigenvector_centrality did not settle in {max_rounds} rounds")


def edge_key(a: Column, b: Column) -> tuple[Column, Column]:
    """Order an unordered pair as (smaller, larger)."""
    return F.least(a, b), F.greatest(a, b)
