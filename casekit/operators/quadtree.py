"""Adaptive quadtree over a point table, and a buffered point-in-leaf join.

Each point gets its quadkey at the maximum depth by bisecting the bounding
box: digit 0 south-west, 1 south-east, 2 north-west, 3 north-east, a point
on a midline going west or south.  A cell is split while it holds more
points than the capacity.  Points are read once, to be counted by key; the
counts of larger cells are sums of these.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casekit.session import checkpoint

LEVELS_AT_ONCE = 8

# Bisection path of one point: the box shrinks by half in each direction per
# level and one digit is appended.
_KEY = """
aggregate(sequence(1, {depth}),
  named_struct('x0', {x0}D, 'y0', {y0}D, 'x1', {x1}D, 'y1', {y1}D, 'key', ''),
  (a, lvl) -> named_struct(
    'x0', CASE WHEN {x} > (a.x0 + a.x1) / 2 THEN (a.x0 + a.x1) / 2 ELSE a.x0 END,
    'y0', CASE WHEN {y} > (a.y0 + a.y1) / 2 THEN (a.y0 + a.y1) / 2 ELSE a.y0 END,
    'x1', CASE WHEN {x} > (a.x0 + a.x1) / 2 THEN a.x1 ELSE (a.x0 + a.x1) / 2 END,
    'y1', CASE WHEN {y} > (a.y0 + a.y1) / 2 THEN a.y1 ELSE (a.y0 + a.y1) / 2 END,
    'key', concat(a.key, CAST((CASE WHEN {y} > (a.y0 + a.y1) / 2 THEN 2 ELSE 0 END)
                           + (CASE WHEN {x} > (a.x0 + a.x1) / 2 THEN 1 ELSE 0 END) AS STRING))
  )).key
"""

# Box of a quadkey, by replaying its digits on the root box.
_BOX = """
aggregate(split({key}, ''),
  named_struct('xmin', {x0}D, 'ymin', {y0}D, 'xmax', {x1}D, 'ymax', {y1}D),
  (a, d) -> CASE WHEN d = '' THEN a ELSE named_struct(
    'xmin', CASE WHEN d IN ('1', '3') THEN (a.xmin + a.xmax) / 2 ELSE a.xmin END,
    'ymin', CASE WHEN d IN ('2', '3') THEN (a.ymin + a.ymax) / 2 ELSE a.ymin END,
    'xmax', CASE WHEN d IN ('1', '3') THEN a.xmax ELSE (a.xmin + a.xmax) / 2 END,
    'ymax', CASE WHEN d IN ('2', '3') THEN a.ymax ELSE (a.ymin + a.ymax) / 2 END) END)
"""

# Column and row of a quadkey's cell among the 2^d x 2^d cells of its level.
_CELL = """
aggregate(split({key}, ''), named_struct('ix', 0L, 'iy', 0L),
  (a, d) -> CASE WHEN d = '' THEN a ELSE named_struct(
    'ix', a.ix * 2 + CAST(d AS INT) % 2, 'iy', a.iy * 2 + CAST(d AS INT) DIV 2) END)
"""


def bounding_box(points: DataFrame, x: str, y: str) -> tuple[float, float, float, float]:
    """The four numbers of the root box (one aggregate row)."""
    r = points.agg(F.min(x), F.min(y), F.max(x), F.max(y)).first()
    return float(r[0]), float(r[1]), float(r[2]), float(r[3])


def quadkey(x: str, y: str, box: tuple[float, float, float, float], depth: int) -> Column:
    x0, y0, x1, y1 = (repr(v) for v in box)
    return F.expr(_KEY.format(depth=depth, x0=x0, y0=y0, x1=x1, y1=y1, x=f"`{x}`", y=f"`{y}`"))


def key_box(key: str, box: tuple[float, float, float, float]) -> Column:
    x0, y0, x1, y1 = (repr(v) for v in box)
    return F.expr(_BOX.format(key=f"`{key}`", x0=x0, y0=y0, x1=x1, y1=y1))


def key_cell(key: str) -> Column:
    return F.expr(_CELL.format(key=f"`{key}`"))


def quadtree_cells(points: DataFrame, capacity: int = 50, max_depth: int = 24,
                   id_col: str = "id", x: str = "x", y: str = "y") -> DataFrame:
    """Leaves of the adaptive quadtree: ``(quadkey, xmin, ymin, xmax, ymax, n, overfull)``.

    The root is the bounding box of all points and is the only leaf when it
    is within capacity.  A cell over capacity splits into four children,
    empty ones kept; splitting stops at ``max_depth``, where a leaf may stay
    over capacity and is flagged ``overfull``.
    """
    pts = points.select(F.col(id_col).alias("id"), F.col(x).alias("x"), F.col(y).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    box = bounding_box(pts, "x", "y")
    counts = checkpoint(pts.groupBy(quadkey("x", "y", box, max_depth).alias("key")).agg(F.count("*").alias("n")))
    leaves, top = [], 0
    while True:
        bottom = min(top + LEVELS_AT_ONCE, max_depth)
        cells = checkpoint(counts.groupBy(F.substring("key", 1, bottom).alias("key")).agg(F.sum("n").alias("n")).select(
            F.explode(F.sequence(F.lit(top), F.lit(bottom))).alias("depth"), "key", "n").groupBy(
            "depth", F.expr("substring(key, 1, depth)").alias("quadkey")).agg(F.sum("n").alias("n")))
        overfull = F.col("n") > capacity
        if top == 0:
            leaves.append(cells.where((F.col("depth") == 0) & (~overfull | (F.col("depth") == max_depth))).select("quadkey", "n"))
        children = cells.where(overfull & (F.col("depth") < bottom)).select(F.explode(F.array(*[
            F.concat("quadkey", F.lit(str(d))) for d in range(4)])).alias("quadkey"))
        level = children.join(cells, "quadkey", "left").select("quadkey", F.coalesce("n", F.lit(0)).alias("n"))
        leaves.append(level.where(~overfull | (F.length("quadkey") == max_depth)))
        split = cells.where(overfull & (F.col("depth") == bottom)).select(F.col("quadkey").alias("prefix"))
        if bottom == max_depth or split.isEmpty():
            break
        counts = counts.join(split, F.substring("key", 1, bottom) == F.col("prefix"), "left_semi")
        top = bottom
    out = reduce(DataFrame.unionByName, leaves)
    b = key_box("quadkey", box)
    return out.select("quadkey", b["xmin"].alias("xmin"), b["ymin"].alias("ymin"),
                      b["xmax"].alias("xmax"), b["ymax"].alias("ymax"),
                      F.col("n").cast("long").alias("n"),
                      (F.col("n") > capacity).alias("overfull"))


def quadtree_buffer_join(points: DataFrame, leaves: DataFrame, buff: float = 0.2,
                         max_depth: int = 24, id_col: str = "id", x: str = "x", y: str = "y"
                         ) -> DataFrame:
    """``(quadkey, id)`` for each point strictly inside a leaf widened by ``buff``.

    A leaf grows on each side by width * buff / 2 and height * buff / 2.
    With buff < 2 the widened leaf only reaches into the cells next to it
    at its own level, so leaves are copied to their 3 x 3 neighbourhood of
    same-level cells and points are matched on their cell at each leaf
    level (the few distinct leaf depths are brought to the driver).
    """
    if not 0 <= buff < 2:
        raise ValueError("buff must lie in [0, 2)")
    pts = points.select(F.col(id_col).alias("id"), F.col(x).alias("x"), F.col(y).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    box = bounding_box(pts, "x", "y")
    lv = leaves.select("quadkey", "xmin", "ymin", "xmax", "ymax",
                       F.length("quadkey").alias("depth"), key_cell("quadkey").alias("c"))
    depths = sorted(r[0] for r in lv.select("depth").distinct().collect())
    hx = (F.col("xmax") - F.col("xmin")) * (buff / 2)
    hy = (F.col("ymax") - F.col("ymin")) * (buff / 2)
    probe = lv.select("quadkey", "depth", (F.col("xmin") - hx).alias("bx0"),
                      (F.col("ymin") - hy).alias("by0"), (F.col("xmax") + hx).alias("bx1"),
                      (F.col("ymax") + hy).alias("by1"), F.col("c.ix").alias("ix"),
                      F.col("c.iy").alias("iy"),
                      F.explode(F.array(*[F.array(F.lit(a), F.lit(b)) for a in (-1, 0, 1)
                                          for b in (-1, 0, 1)])).alias("o"))
    probe = probe.select("quadkey", "depth", "bx0", "by0", "bx1", "by1",
                         (F.col("ix") + F.col("o")[0]).alias("ix"),
                         (F.col("iy") + F.col("o")[1]).alias("iy"))
    keyed = pts.select("id", "x", "y", quadkey("x", "y", box, max_depth).alias("key"))
    cells = keyed.select("id", "x", "y", F.explode(F.array(*[F.lit(d) for d in depths])).alias(
        "depth"), "key").withColumn("prefix", F.expr("substring(key, 1, depth)"))
    cells = cells.select("id", "x", "y", "depth", key_cell("prefix").alias("c")).select(
        "id", "x", "y", "depth", F.col("c.ix").alias("ix"), F.col("c.iy").alias("iy"))
    hits = probe.join(cells, ["depth", "ix", "iy"]).where(
        (F.col("x") > F.col("bx0")) & (F.col("x") < F.col("bx1")) &
        (F.col("y") > F.col("by0")) & (F.col("y") < F.col("by1")))
    return hits.select("quadkey", F.col("id").alias(id_col))
