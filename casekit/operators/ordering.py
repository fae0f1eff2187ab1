"""Global order without a single-partition window.

A window with an ``orderBy`` but no ``partitionBy`` sends every row to one
task.  These operators range-partition instead: Spark samples the sort keys
to pick partition bounds, each partition is sorted locally, and a small
table of per-partition row counts (one row per partition) turns local
positions into global ones.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casekit.session import checkpoint

_ID_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _rows_before(sizes: DataFrame) -> Column:
    """Rows in all partitions before the row's own ``_pid``; ``sizes`` has one row ``(_pid, n)`` a partition."""
    counts = {r["_pid"]: r["n"] for r in sizes.collect()}
    starts = accumulate((counts.get(i, 0) for i in range(max(counts, default=0))), initial=0)
    return F.get(F.array(*[F.lit(s) for s in starts]), F.col("_pid")).cast("long")


def sorted_ordinal(df: DataFrame, order: list[Column | str], out: str = "ordinal",
                   partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ascending ``order`` (a total order is the caller's job).

    Rows are range-partitioned on the order keys and sorted within each
    partition; the partition index and local position are stored and the
    result checkpointed so both passes below see the same layout.  The only
    data returned to the driver is one count per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    laid = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id()))
    laid = checkpoint(laid)
    before = _rows_before(laid.groupBy("_pid").agg(F.count("*").alias("n")))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ID_SHIFT)
    return laid.withColumn(out, before + local + 1).drop("_pid", "_mid")


def value_positions(df: DataFrame, group: str, value: str) -> DataFrame:
    """Every distinct ``value`` of a ``group``, its rows ``_n`` and the group's rows before it ``_before``.

    Equal values are counted before they are put in order, so a value that
    many rows share is one row here and never fills a task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(group, value).agg(F.count("*").alias("_n"))
    laid = checkpoint(counts.repartitionByRange(n, group, value).withColumn("_pid", F.spark_partition_id()))
    earlier = Window.partitionBy("_pid").orderBy(group, value).rowsBetween(Window.unboundedPreceding, -1)
    placed = laid.withColumn("_at", _rows_before(laid.groupBy("_pid").agg(F.sum("_n").alias("n")))
                             + F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    starts = placed.groupBy(group).agg(F.min("_at").alias("_start"))
    return placed.join(starts, group).select(group, value, "_n", (F.col("_at") - F.col("_start")).alias("_before"))


def average_ranks(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Rank of ``value`` within each ``group`` (1-based), ties getting their average rank."""
    ranks = value_positions(df, group, value).select(
        group, value, (F.col("_before") + (F.col("_n") + 1) / 2).alias(out))
    return df.join(ranks, [group, value])


def exact_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position p*(n-1).

    Returns ``(group, q_<i>)`` per probability, in the order given.  The
    distinct values are placed by :func:`value_positions`; each target position
    takes the value whose rows cover it, so no group is ever gathered into one
    task.
    """
    vals = df.select(group, value).where(F.col(value).isNotNull())
    placed = checkpoint(value_positions(vals, group, value))
    meta = placed.groupBy(group).agg(F.sum("_n").alias("_n"))
    targets = meta.select(group, "_n", F.posexplode(F.array(*[F.lit(p) for p in probs]))
                          .alias("_qi", "_p"))
    targets = targets.withColumn("_at", F.col("_p") * (F.col("_n") - 1)).withColumn(
        "_lo", F.floor("_at").cast("long")).withColumn("_hi", F.ceil("_at").cast("long"))
    picks = targets.select(group, "_qi", "_at", "_lo", "_hi",
                           F.explode(F.array("_lo", "_hi")).alias("_k")).distinct()
    got = picks.join(placed, group).where(
        (F.col("_before") <= F.col("_k")) & (F.col("_k") < F.col("_before") + F.col("_n")))
    per = got.groupBy(group, "_qi").agg(
        F.first("_at").alias("_at"), F.first("_lo").alias("_lo"),
        F.max(F.when(F.col("_k") == F.col("_lo"), F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_k") == F.col("_hi"), F.col(value))).alias("_vhi"))
    per = per.withColumn("_q", F.col("_vlo") + (F.col("_at") - F.col("_lo")) * (
        F.col("_vhi") - F.col("_vlo")))
    wide = per.groupBy(group).pivot("_qi", list(range(len(probs)))).agg(F.first("_q"))
    return wide.select(group, *[F.col(str(i)).alias(f"q_{i}") for i in range(len(probs))])
