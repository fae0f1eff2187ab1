"""Mixing sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.operators.ordering import sorted_ordinal
from casekit.session import materialize
from casekit.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 4096
MOST_COPIES = 3.0
# Documents of more than this part of their source's words are settled first.
LONG_PART = 1000
CERTAIN = 1e-9


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, limit: float = MOST_COPIES) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` holds ``source``, ``weight`` and ``source_size``.  The sources
    share the sum of all sizes by weight.  No target exceeds ``limit`` times
    its source's size; what is cut off is shared out again by weight among the
    others until no target is above its limit.  Each pass is one aggregate.
    """
    share = None
    while True:
        free = F.lit(True) if share is None else F.col("weight") * share < F.col("source_size") * limit
        sums = sizes.agg(
            F.sum("source_size").alias("total"), F.sum(F.when(free, F.col("weight"))).alias("weight"),
            F.sum(F.when(~free, F.col("source_size") * limit)).alias("full")).first()
        if not sums["weight"]:
            break
        next_share = ((sums["total"] or 0) - (sums["full"] or 0)) / sums["weight"]
        if share is not None and next_share <= share * (1 + 1e-12):
            break
        share = next_share
    return sizes.withColumn("target", F.least(F.col("weight") * F.lit(float(share or 0)),
                                              F.col("source_size") * limit).cast("double"))


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the fractional copies of one block of a source's documents, two at a time.

    Words move from one document of a pair to the other until one of the two
    is taken whole or not at all.  The direction is random, with odds that
    leave each document's expected copies as they were, and the pair's words
    stay the same.  One document can remain fractional.  If the block is all
    that is left of its source (``n`` rows), that one is rounded at random, but
    if only one way leaves no more words too many or too few than others can
    ``drop`` or ``add``, that way.  The words it misses are made up by turning
    over smaller documents, as far as there are any.
    """
    rows = rows.sort_values(["size", "chance"], ignore_index=True)
    share, size, chance = rows["share"].to_numpy(copy=True), rows["size"].to_numpy(), rows["chance"].to_numpy()
    held = -1
    for i in range(len(rows)):
        if size[i] == 0 or not CERTAIN < share[i] < 1 - CERTAIN:
            share[i] = round(share[i]) if size[i] else 0.0
            continue
        if held < 0:
            held = i
            continue
        up = min((1 - share[held]) * size[held], share[i] * size[i])
        down = min(share[held] * size[held], (1 - share[i]) * size[i])
        moved = up if chance[i] * (up + down) < down else -down
        share[held] += moved / size[held]
        share[i] -= moved / size[i]
        unsettled = [k for k in (held, i) if CERTAIN < share[k] < 1 - CERTAIN]
        for k in {held, i} - set(unsettled):
            share[k] = round(share[k])
        held = unsettled[0] if unsettled else -1
    if held >= 0 and len(rows) == rows["n"].iloc[0]:
        under, over = share[held] * size[held] <= rows["add"].iloc[0], (1 - share[held]) * size[held] <= rows["drop"].iloc[0]
        taken = float(chance[held] < share[held] if under == over else over)
        excess = (taken - share[held]) * size[held]
        share[held] = taken
        for k in np.argsort(-size, kind="stable"):
            if k != held and 0 < size[k] <= abs(excess) and share[k] == (excess > 0):
                share[k] = 1 - share[k]
                excess -= size[k] if excess > 0 else -size[k]
    return rows.assign(share=share)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how often each document is taken so that sources meet their targets.

    Sources, in code-point order with null last, get the ``weights`` in turn.
    A source's documents all expect target / size copies, at most three.  The
    whole part is taken for sure; the fractional parts are rounded by pairs.
    The longest documents, of which a source has at most ``LONG_PART``, are
    settled first; the others then share what these leave of the target.  They
    are rounded within blocks of some thousand documents, then among what each
    block left open, level by level.  What the last open document of a source
    misses is made up by smaller ones.

    Results depend on ids, sizes and ``seed`` alone, so reruns agree.  Texts
    without words take part with size 0.  Returns per row ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size")), "mix-sizes")
    totals = materialize(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n")), "mix-sources")
    ranked = sorted_ordinal(totals, [F.col("source").asc_nulls_last()])
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.withColumn("weight", F.get(listed, (F.col("ordinal") - 1) % len(weights)))
    targets = materialize(source_targets(weighted).withColumn(
        "expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)),
        "mix-targets").drop("ordinal", "weight")

    is_long = F.col("size") * LONG_PART > F.col("source_size")
    joined = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "d.source", "size", "source_size", "target", "expected", is_long.alias("long"))
    parts = materialize(joined.groupBy("source").agg(
        F.count_if("long").alias("n_long"), F.count_if(~F.col("long")).alias("n_short"),
        F.sum(F.when(F.col("long"), 0).otherwise(F.col("size"))).alias("short_words")), "mix-parts")

    def with_source(rows: DataFrame, of_source: DataFrame) -> DataFrame:
        return rows.alias("d").join(of_source.withColumnRenamed("source", "_source").alias("t"),
                                    F.col("d.source").eqNullSafe(F.col("_source"))).drop("_source")

    def in_shares(rows: DataFrame) -> DataFrame:
        whole = F.floor(F.col("expected") + CERTAIN)
        return rows.withColumn("whole", whole).withColumn("share", F.greatest(F.lit(0.0), F.col("expected") - whole))

    def with_chance(rows: DataFrame, level: int) -> DataFrame:
        key = F.xxhash64("doc_id", "size", F.lit(seed + level))
        return rows.withColumn("chance", F.pmod(key, F.lit(1 << 30)) / float(1 << 30)).withColumn(
            "block", F.pmod(F.shiftright(key, 32), blocks))

    blocks = F.lit(1)
    long = with_chance(in_shares(with_source(joined.where("long"), parts)), -1).select(
        "doc_id", "source", "size", "source_size", "target", F.col("n_long").alias("n"), "whole", "share", "chance", "block",
        (F.col("expected") * F.col("short_words")).alias("drop"),
        ((MOST_COPIES - F.col("expected")) * F.col("short_words")).alias("add"))
    settled = materialize(long.groupBy("source").applyInPandas(settle, long.schema), "mix-long")
    used = parts.join(settled.groupBy(F.col("source").alias("_source")).agg(
        F.sum((F.col("whole") + F.col("share")) * F.col("size")).alias("used")),
        F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", F.col("n_short").alias("n"), "short_words", F.coalesce("used", F.lit(0.0)).alias("used"))
    left_over = F.coalesce(F.try_divide(F.col("target") - F.col("used"), F.col("short_words")), F.lit(0.0))
    rows = in_shares(with_source(joined.where(~F.col("long")), materialize(used, "mix-used")).withColumn(
        "expected", F.least(F.greatest(left_over, F.lit(0.0)), F.lit(MOST_COPIES)))).withColumn(
            "drop", F.lit(0.0)).withColumn("add", F.lit(0.0))
    blocks, level = F.ceil(F.col("n") / BLOCK_ROWS), 0
    columns = ["doc_id", "source", "size", "source_size", "target", "n", "whole", "share", "chance", "block", "drop", "add"]
    while True:
        dealt = with_chance(rows, level).select(*columns)
        done = materialize(dealt.groupBy("source", "block").applyInPandas(settle, dealt.schema), "mix-settled")
        still_open = (F.col("share") > 0) & (F.col("share") < 1)
        closed = done.where(~still_open)
        settled = settled.unionByName(closed)
        remaining = done.where(still_open)
        if remaining.isEmpty():
            break
        # One document a block at most is open now; n falls to that count.
        left = materialize(remaining.groupBy("source").agg(F.count("*").alias("n")), "mix-open")
        rows = with_source(remaining.drop("n"), left)
        level += 1
    return settled.withColumn("copies", F.col("whole") + F.col("share").cast("long")).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The rows of ``docs``, each as many times as the mix takes it; see :func:`mix_sources`."""
    copies = mix_sources(docs, id_col=id_col, **options).where("copies > 0").groupBy("doc_id").agg(
        F.max("copies").alias("_copies")).withColumnRenamed("doc_id", "_mixed_id")
    taken = docs.join(copies, docs[id_col].eqNullSafe(copies["_mixed_id"]))
    return taken.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")).drop("_copy")


def documents_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
