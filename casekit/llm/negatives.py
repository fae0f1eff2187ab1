"""Hard negatives for contrastive training, scored exactly by table lookups.

Vectors are held as whole numbers.  A candidate is stored as bit planes: for
each binary digit and each group of eight components, one byte that holds this
digit of the eight.  For an anchor, the sum of every subset of its components
in a group is worked out once; the inner product is then one lookup a byte,
with the sum doubled from each digit to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casekit.llm.graphindex import pack_arrays, unpack_arrays
from casekit.session import materialize

BLOCK_ROWS = 4096
BLOCKS_PER_PARTITION = 64
TABLE_ANCHORS = 64
GROUP = 8


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes by digit (highest, the sign, last), group of components and row."""
    digits = int(max(values.max(initial=0), -1 - values.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((values >> k & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for k in range(digits)])


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For each group of components, the sums of all its 256 subsets, one column an anchor."""
    groups = -(-anchors.shape[1] // GROUP)
    parts = np.zeros((groups * GROUP, len(anchors)), dtype=kind)
    parts[:anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 1 << GROUP, len(anchors)), dtype=kind)
    for j in range(GROUP):
        sums[:, 1 << j:2 << j] = sums[:, :1 << j] + parts[j::GROUP, None]
    return sums


def inner_products(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products, one row a candidate and one column an anchor.

    Raises OverflowError where a hundredfold score might not fit into 64 bits.
    """
    digits, groups, rows = planes.shape
    largest = max((sum(abs(int(x)) for x in anchor) for anchor in anchors), default=0) << digits
    if largest >= 1 << 56:
        raise OverflowError("components are too large for exact 64-bit scores")
    kind = np.int32 if largest < 1 << 31 else np.int64
    sums = subset_sums(anchors, kind)
    scores = np.zeros((rows, len(anchors)), dtype=kind)
    found = np.empty_like(scores)
    for k in reversed(range(digits)):
        scores += scores
        for g in range(groups):
            np.take(sums[g], planes[k, g], axis=0, out=found, mode="clip")
            scores += found
        if k == digits - 1:  # the sign's digit counts negatively
            np.negative(scores, out=scores)
    return scores


def first_rows(allowed: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each column, ties by smaller id."""
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((ids[rows], -scores[rows, columns], columns))
    rows, columns = rows[order], columns[order]
    keep = np.arange(len(columns)) - np.searchsorted(columns, columns) < k
    return rows[keep], columns[keep]


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers of all usable rows, one row an id."""
    parts = F.col(vector_col).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(finite & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.struct(
        F.col(label_col).cast("long").alias("label"),
        F.transform(parts, lambda x: F.floor(x * F.lit(float(scale)))).alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def in_blocks(rows: DataFrame, planes: bool) -> DataFrame:
    """Blocks of up to some thousand rows of one vector length, packed as arrays in one value each."""
    lists = [name for name in rows.columns if name not in ("id", "label", "vector")]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].str.len()):
                for start in range(0, len(same), BLOCK_ROWS):
                    part = same.iloc[start:start + BLOCK_ROWS]
                    values = np.stack(part["vector"].to_numpy()).astype(np.int64)
                    arrays = {"planes": bit_planes(values)} if planes else {"vectors": values}
                    arrays |= {name: np.stack(part[name].to_numpy()) for name in lists}
                    block = pack_arrays(size=np.array(values.shape[1]), ids=part["id"].to_numpy(),
                                        labels=part["label"].to_numpy(), **arrays)
                    yield pd.DataFrame({"block": [block]})

    return rows.mapInPandas(packed, "block binary")


def candidate_blocks(rows: DataFrame) -> DataFrame:
    """All rows as bit planes, in blocks of neighbouring labels, spread evenly however frequent a label is."""
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = min(blocks, max(usual, blocks // BLOCKS_PER_PARTITION))
    spread = rows.repartitionByRange(count, "label", F.xxhash64("id")).sortWithinPartitions("label")
    return materialize(in_blocks(spread, planes=True), "negatives-candidates")


def compared(candidates: DataFrame, anchors: DataFrame, choose, schema: str) -> DataFrame:
    """Apply ``choose(block, anchors)`` to every block of candidates with every block of anchors.

    This asks a stated set of queries of all rows: pairs of blocks are formed,
    never pairs of rows.  Spark sends the anchors to the candidates if they
    are small enough by its own threshold; if not, each task reads one part of
    either table, so nothing is shuffled.
    """
    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["block"], batch["anchors"]):
                block, asked = unpack_arrays(left), unpack_arrays(right)
                if block["size"] == asked["size"]:
                    yield from choose(block, asked)

    return candidates.crossJoin(anchors.withColumnRenamed("block", "anchors")).mapInPandas(chosen, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows of other labels that are almost as near to an anchor as its positives.

    Components count as ``floor(scale * x)`` and scores are exact inner
    products of these.  An anchor's positives are the ``positives`` rows of
    its label that score highest, itself excluded.  For each of them, the
    ``negatives`` highest rows of other labels are returned that score at most
    as much as the positive and at least ``least_percent`` of it.  Ties go to
    the smaller id.  Every anchor is compared with all rows.

    ``anchors`` has the columns of ``vectors``; ids and labels are whole
    numbers.  Rows with a null id, label or vector, or with a null or
    non-finite component, take no part.  Of rows that share an id, the one with
    the smallest label, then vector, counts.  Vectors of another length than the
    anchor's are not compared.  Anchors without positives, and positives without
    negatives, have no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    columns = id_col, vector_col, label_col
    candidates = candidate_blocks(materialize(whole_vectors(vectors, scale, *columns), "negatives-rows"))
    asked = materialize(whole_vectors(anchors, scale, *columns), "negatives-anchors")

    def pieces(block: dict, asked: dict, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scores of the wanted anchors, some at a time, with their places."""
        for start in range(0, len(wanted), TABLE_ANCHORS):
            some = wanted[start:start + TABLE_ANCHORS]
            yield some, inner_products(block["planes"], asked["vectors"][some])

    def nearest_of_label(block: dict, asked: dict) -> Iterator[pd.DataFrame]:
        for some, scores in pieces(block, asked, np.flatnonzero(np.isin(asked["labels"], block["labels"]))):
            allowed = (block["labels"][:, None] == asked["labels"][some]) & (block["ids"][:, None] != asked["ids"][some])
            rows, of = first_rows(allowed, scores, block["ids"], positives)
            yield pd.DataFrame({"anchor_id": asked["ids"][some][of], "id": block["ids"][rows], "score": scores[rows, of]})

    nearest = compared(candidates, materialize(in_blocks(asked, planes=False), "negatives-asked"), nearest_of_label,
                       "anchor_id long, id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = nearest.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    lists = chosen.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("p"))
    fill = F.array_repeat(F.lit(0).cast("long"), positives - F.size("p"))
    padded = lists.select(F.col("anchor_id").alias("id"), F.size("p").alias("n"), F.concat("p.id", fill).alias("positive_id"),
                          F.concat("p.score", fill).alias("positive_score"))
    matched = materialize(in_blocks(asked.join(padded, "id"), planes=False), "negatives-matched")

    def nearest_of_others(block: dict, asked: dict) -> Iterator[pd.DataFrame]:
        for some, scores in pieces(block, asked, np.arange(len(asked["ids"]))):
            other = block["labels"][:, None] != asked["labels"][some]
            hundredfold = scores.astype(np.int64) * 100
            for i in range(positives):
                score = asked["positive_score"][some, i]
                near = (hundredfold >= least_percent * score) & (scores <= score) & (i < asked["n"][some])
                rows, of = first_rows(other & near, scores, block["ids"], negatives)
                yield pd.DataFrame({
                    "anchor_id": asked["ids"][some][of], "positive_id": asked["positive_id"][some, i][of],
                    "negative_id": block["ids"][rows], "positive_score": score[of], "negative_score": scores[rows, of]})

    found = compared(candidates, matched, nearest_of_others,
                     "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
