"""Approximate nearest neighbours by inner product over a sharded graph index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casekit.llm.graphindex import build, pack_arrays, search, unpack_arrays
from casekit.session import materialize
from casekit.sources.tables import read_table

SHARD_VECTORS = 8192
GROUP_QUERIES = 8192


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector``, as bytes of doubles, of every vector that has a direction."""
    parts = F.col(vector_col).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(finite & F.exists(parts, lambda x: x != 0) & F.col(id_col).isNotNull())

    def as_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Adding 0.0 makes negative zeros equal to others.
            packed = [(np.asarray(v, dtype="<f8") + 0.0).tobytes() for v in batch["vector"]]
            yield pd.DataFrame({"id": batch["id"], "vector": packed})

    return rows.select(F.col(id_col).cast("long").alias("id"), parts.alias("vector")).mapInPandas(
        as_bytes, "id long, vector binary")


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Each different vector once, with its ``k + 1`` smallest ids, all that a result can name."""
    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch.drop_duplicates().sort_values("id").groupby("vector", sort=False)["id"]
            first = ids.apply(lambda group: group.to_numpy()[:k + 1].tolist())
            yield pd.DataFrame({"vector": first.index, "ids": first.to_numpy()})

    return rows.mapInPandas(smallest, "vector binary, ids array<long>").groupBy("vector").agg(
        F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1).alias("ids"))


def build_index(rows: DataFrame, k: int) -> DataFrame:
    """One row per shard of some thousand different vectors of one length, holding its graph."""
    vectors = materialize(distinct_vectors(rows, k).withColumn("size", F.length("vector")), "index-vectors")
    shards = F.greatest(F.lit(1), F.ceil(F.col("n") / SHARD_VECTORS))
    sizes = materialize(vectors.groupBy("size").agg(F.count("*").alias("n")), "index-sizes")
    dealt = vectors.join(F.broadcast(sizes) if sizes.count() < 1000 else sizes, "size").withColumn(
        "shard", F.pmod(F.xxhash64("vector"), shards)).withColumn("order", F.xxhash64("vector", F.lit(1))).drop("n")

    def indexed(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("order")  # random, so that higher layers hold vectors from everywhere
        originals = np.frombuffer(b"".join(shard["vector"]), dtype="<f8").reshape(len(shard), -1)
        points, layers = build(originals)
        graph = pack_arrays(originals=originals, points=points, ids=np.concatenate(shard["ids"].to_numpy()),
                            counts=shard["ids"].str.len().to_numpy(), **{f"layer{i}": x for i, x in enumerate(layers)})
        return pd.DataFrame({"size": shard["size"].iloc[:1], "shard": shard["shard"].iloc[:1], "graph": [graph]})

    return materialize(dealt.groupBy("size", "shard").applyInPandas(indexed, "size int, shard long, graph binary"),
                       "index-shards")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, width: int = 128,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` of largest inner product with each query.

    Both tables have ids and vectors.  A row is no neighbour of a query of its
    own id.  Vectors that are null, zero, or hold null or non-finite values
    take no part, and vectors of another length than the query's are not
    compared.  Equal vectors are indexed once, however many rows hold them.

    Every shard is searched for every query, in groups of queries of limited
    size, and the results are merged.  ``width`` nodes are kept in view during
    a search; more find more of the true neighbours.  Scores are exact.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id.
    """
    index = build_index(usable(vectors, id_col, vector_col), k)
    asked = materialize(usable(queries, id_col, vector_col).dropDuplicates(["id", "vector"])
                        .withColumn("size", F.length("vector")), "index-queries")
    groups = max(1, -(-asked.count() // GROUP_QUERIES))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.lit(groups)))
    spread_index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    spread_queries = asked.join(index.select("size", "shard").toDF("size", "shard"), "size")

    def searched(shard: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(wanted):
            graph = unpack_arrays(shard["graph"].iloc[0])
            layers = [graph[f"layer{i}"] for i in range(sum(name.startswith("layer") for name in graph))]
            originals, ends = graph["originals"], np.cumsum(graph["counts"])
            asked_vectors = np.frombuffer(b"".join(wanted["vector"]), dtype="<f8").reshape(len(wanted), -1)
            for query, vector, nodes in zip(wanted["id"], asked_vectors,
                                            search(graph["points"], layers, asked_vectors, max(width, k + 1))):
                nodes = nodes[nodes >= 0]
                scores, counts = (originals[nodes] * vector).sum(axis=1), graph["counts"][nodes]
                ids = np.concatenate([graph["ids"][ends[n] - graph["counts"][n]:ends[n]] for n in nodes])
                scores = np.repeat(scores, counts)[ids != query]
                ids = ids[ids != query]
                order = np.lexsort((ids, -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[order], "score": scores[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "shard", "part"]
    found = spread_index.groupBy(*keys).cogroup(spread_queries.groupBy(*keys)).applyInPandas(
        searched, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embeddings_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
