"""Everyday table operators shared by the studies: reading and writing, column
selection, keyed joins, set operations, counts and calendar columns.

All are thin compositions of DataFrame calls, so Catalyst prunes columns,
pushes filters to the scan and chooses the join strategy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.operators.features import hash_order


def scan_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Headed CSV; with a schema no inference pass is made."""
    reader = spark.read.option("header", True)
    return reader.schema(schema).csv(path) if schema else reader.option(
        "inferSchema", True).csv(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line with the file it came from: ``(value, file_name)``."""
    return spark.read.text(path).select("value", F.col("_metadata.file_name").alias("file_name"))


def sink_predictions_csv(df: DataFrame, path: str, key: str | None = None,
                         prediction: str = "prediction", as_integer: bool = False) -> None:
    """Write input columns plus the prediction, or only key and prediction, as headed CSV.

    With ``as_integer`` the prediction is truncated to a whole number.
    """
    pred = F.floor(prediction).cast("long") if as_integer else F.col(prediction)
    out = df.select(key, pred.alias(prediction)) if key else df.withColumn(prediction, pred)
    out.write.mode("errorifexists").option("header", True).csv(path)


def sink_delimited(df: DataFrame, path: str, fields: list[str], sep: str = " | ") -> None:
    """Rows of the chosen fields joined by ``sep`` with a header; missing values are empty."""
    df.select(*[F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f) for f in fields]).write.mode(
        "errorifexists").option("sep", sep).option("header", True).option("emptyValue", "").csv(path)


def select_design(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                  rename: dict[str, str] | None = None, targets: list[str] | None = None
                  ) -> tuple[DataFrame, list[str]]:
    """Select, drop and rename columns; returns the frame and its feature columns
    (all columns except keys kept aside as ``targets``)."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    features = [c for c in out.columns if c not in set(targets or [])]
    return out, features


def split_on_null(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """Rows where ``col`` is set, and rows where it is null."""
    return df.where(F.col(col).isNotNull()), df.where(F.col(col).isNull())


def drop_incomplete(df: DataFrame, cols: list[str], sentinel=0) -> DataFrame:
    """Drop a row when any of ``cols`` is null or equals the sentinel."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(sentinel))
    return df.where(cond)


def align_to_template(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Give scoring data the training columns in order: missing ones are 0, extras dropped.

    ``columns``: ``[(name, type)]`` of the training table.
    """
    have = set(df.columns)
    return df.select(*[(F.col(c) if c in have else F.lit(0)).cast(t).alias(c) for c, t in columns])


def join_feature_blocks(base: DataFrame, blocks: list[DataFrame], key: str,
                        how: str = "left") -> DataFrame:
    """Join feature blocks onto a base table by key (left keeps every base row;
    full keeps keys seen in any block)."""
    out = base
    for b in blocks:
        out = out.join(b, key, how)
    return out


def join_child_counts(parent: DataFrame, child: DataFrame, key: str, out: str = "n_children"
                      ) -> DataFrame:
    """Child rows per parent (0 if none) and a has-any flag; counted before the join."""
    counts = child.groupBy(key).agg(F.count("*").alias(out))
    j = parent.join(counts, key, "left")
    n = F.coalesce(F.col(out), F.lit(0)).cast("long")
    return j.withColumn(out, n).withColumn(f"has_{out}", (n > 0).cast("int"))


def semi_join_children(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose parent exists."""
    return child.join(parent.select(key), key, "left_semi")


def union_rows(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing on one side are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def intersect_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys present in both tables."""
    return a.select(key).intersect(b.select(key))


def except_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``a`` not present in ``b``."""
    return a.select(key).subtract(b.select(key))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each level, with its share of non-null rows."""
    counts = df.groupBy(col).agg(F.count("*").alias("n"))
    total = df.where(F.col(col).isNotNull()).count()
    return counts.withColumn("share", F.when(F.col(col).isNotNull(),
                                             F.col("n") / F.lit(max(total, 1))))


def fit_vocabulary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-null levels of each column: ``(column_name, level)``."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                  F.col(c).cast("string").alias("level"))
                                         for c in cols])).alias("v"))
    return long.select("v.*").where(F.col("level").isNotNull()).distinct()


def activity_counts(df: DataFrame, ts: str, grain: str = "day") -> DataFrame:
    """Rows per calendar day, or per hour of day."""
    key = F.to_date(ts).alias("day") if grain == "day" else F.hour(ts).alias("hour")
    return df.groupBy(key).agg(F.count("*").alias("n"))


def normalize_dates(df: DataFrame, text_cols: list[str] | None = None,
                    epoch_cols: list[str] | None = None) -> DataFrame:
    """Text timestamps and epoch seconds to dates (unparseable text gives null)."""
    out = df
    for c in text_cols or []:
        out = out.withColumn(c, F.to_date(F.try_to_timestamp(F.col(c))))
    for c in epoch_cols or []:
        out = out.withColumn(c, F.to_date(F.timestamp_seconds(F.col(c))))
    return out


def calendar_features(ts: Column) -> list[Column]:
    """Monday-to-Friday flag, hour, ``MM-yyyy`` month key and a flag for quarters 2 and 3."""
    return [F.dayofweek(ts).between(2, 6).cast("int").alias("weekday"),
            F.hour(ts).alias("hour"), F.date_format(ts, "MM-yyyy").alias("month_key"),
            F.quarter(ts).isin(2, 3).cast("int").alias("q23")]


def days_since(date: Column, as_of: str) -> Column:
    """Whole days from ``date`` to the fixed ``as_of`` date (null if unparseable)."""
    return F.datediff(F.lit(as_of).cast("date"), F.to_date(F.try_to_timestamp(date.cast("string"))))


def holdout_split(df: DataFrame, key: str, fraction: float = 0.25, seed: int = 7) -> DataFrame:
    """Add ``is_test``: a reproducible random share of rows chosen by a hash of key and seed."""
    u = F.pmod(hash_order(F.col(key), seed), F.lit(1_000_000)) / 1_000_000.0
    return df.withColumn("is_test", u < fraction)


def scale_by_std(df: DataFrame, cols: list[str]) -> DataFrame:
    """Divide columns by their sample standard deviation, without centring."""
    spread = df.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    out = df
    for c in cols:
        s = spread[c]
        out = out.withColumn(c, F.col(c) / F.lit(s) if s else F.col(c))
    return out
