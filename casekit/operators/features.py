"""Feature preparation operators: encodings, scaling, imputation, splits, profiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_order(key: Column, seed: int) -> Column:
    """A pseudo-random but reproducible sort key from a row key and a seed."""
    return F.xxhash64(key.cast("string"), F.lit(str(seed)))


def equals_flag(col: Column, value) -> Column:
    """1 when ``col`` equals ``value`` exactly, else 0 (null gives 0)."""
    return col.eqNullSafe(F.lit(value)).cast("int")


def one_hot(df: DataFrame, col: str, vocab: list[str], prefix: str | None = None,
            drop_first: bool = False) -> DataFrame:
    """Named 0/1 columns for each level; null and unseen levels give all zeros."""
    prefix = prefix if prefix is not None else f"{col}_"
    levels = vocab[1:] if drop_first else vocab
    return df.select("*", *[equals_flag(F.col(col), v).alias(f"{prefix}{v}") for v in levels])


def power_scale(col: Column, power: float = 1.81, scale: float = 1000.0) -> Column:
    return F.pow(col, F.lit(power)) / F.lit(scale)


def relative_delta(actual: Column, base: Column) -> Column:
    """(actual - base) / actual, null when actual is 0."""
    return F.try_divide(actual - base, actual)


def fit_mean_std(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation of the non-null values of each column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def impute_standardize(df: DataFrame, stats: dict[str, tuple[float, float]],
                       names: dict[str, str]) -> list[Column]:
    """v = coalesce(value, mean); z = (v - mean) / sd, or 0 when sd is 0."""
    out = []
    for c, (m, s) in stats.items():
        m = 0.0 if m is None else m
        v = F.coalesce(F.col(c).cast("double"), F.lit(m))
        z = (v - F.lit(m)) / F.lit(s) if s not in (None, 0.0) and not math.isnan(s) else F.lit(0.0)
        out.append(z.alias(names[c]))
    return out


def missing_profile(df: DataFrame, cols: list[str], numeric: set[str]) -> DataFrame:
    """Nulls and zero sentinels of each column, from one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
        if c in numeric:
            aggs.append(F.count_if(F.col(c) == 0).alias(f"zero_{c}"))
    wide = df.agg(*aggs)
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"null_{c}").alias("n_null"),
                               (F.col(f"zero_{c}") if c in numeric else F.lit(None).cast("long"))
                               .alias("n_zero")) for c in cols])
    long = wide.select("n_rows", F.inline(stack))
    return long.select("column_name", "n_rows", "n_null", "n_zero",
                       ((F.col("n_null") + F.coalesce("n_zero", F.lit(0))) / F.col("n_rows"))
                       .alias("share_missing"))


def unpivot(df: DataFrame, ids: list[str], cols: list[str], name: str = "column_name",
            value: str = "value") -> DataFrame:
    return df.unpivot(ids, cols, name, value) if ids else df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in cols])))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation on rows where both are non-null; null if undefined."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
