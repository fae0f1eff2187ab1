"""Fraud study over ``companies`` and long-format ``risk_signals``.

Risk-vendor scores are pivoted into one column per signal key, joined to
company attributes, split into train and test by class, cleaned and
rebalanced, and scored with simple rules and tuned classifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casekit.functions.text import composite_key
from casekit.operators.features import (equals_flag, fit_mean_std, hash_order,
                                        impute_standardize, pearson)
from casekit.operators.neighbors import neighbour_disagreement
from casekit.operators.ordering import sorted_ordinal
from casekit.session import scratch_path
from casekit.sources.tables import read_table

COUNTS = ["num_bank_account_changes", "num_accountants", "num_nacha_errors"]
Z_NAMES = {"num_bank_account_changes": "z_changes", "num_accountants": "z_accountants",
           "num_nacha_errors": "z_nacha"}


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "companies")


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_signals").select(
        "company_id", composite_key(F.col("signal_group"), F.col("metric_type"),
                                    F.col("score_value")).alias("key"), "n_scores")


def signal_vocabulary(signals: DataFrame) -> DataFrame:
    """Distinct signal keys in code-point order with their column names sig_1, sig_2, ..."""
    keys = signals.select("key").distinct()
    ranked = sorted_ordinal(keys, ["key"], "i")
    return ranked.select("key", F.concat(F.lit("sig_"), F.col("i").cast("string")).alias("column"),
                         "i")


def weighted_key_pivot(signals: DataFrame, vocab: DataFrame, columns: list[str]) -> DataFrame:
    """Sum of n_scores per company, one column per signal key, 0 when absent.

    Rows are first summed per (company, key) with a map-side partial
    aggregate; keys are then replaced by their column names from the
    vocabulary (keys may differ only in case, which column names must not)
    and the much smaller table is pivoted.  The column list is passed
    explicitly so Spark skips its value-discovery job.
    """
    per_key = signals.groupBy("company_id", "key").agg(F.sum("n_scores").alias("w"))
    named = per_key.join(vocab.select("key", "column"), "key")
    wide = named.groupBy("company_id").pivot("column", columns).agg(F.first("w"))
    return wide.select("company_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                       for c in columns])


def fraud_design(spark: SparkSession, data_dir: str, vocab_path: str | None = None):
    """Company design table and the signal vocabulary ``[(key, column)]``."""
    companies = _companies(spark, data_dir)
    signals = _signals(spark, data_dir)
    vocab_df = signal_vocabulary(signals)
    if vocab_path:
        vocab_df.select("key", "column").write.mode("errorifexists").parquet(vocab_path)
        vocab_df = spark.read.parquet(vocab_path)
    vocab = [(r["key"], r["column"]) for r in
             vocab_df.orderBy("key").select("key", "column").collect()]
    known = signals.join(companies.select("company_id"), "company_id", "left_semi")
    wide = weighted_key_pivot(known, vocab_df, [c for _, c in vocab])
    base = companies.select(
        "company_id", F.col("is_fraud").cast("int").alias("label"),
        equals_flag(F.col("bank_account_type"), "checking").alias("checking"),
        *[F.col(c).cast("int").alias(c) for c in COUNTS])
    sig_cols = [c for _, c in vocab]
    out = base.join(wide, "company_id", "left").select(
        *base.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in sig_cols])
    return out, vocab


def fraud_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Company design table; the signal vocabulary table is written beside it."""
    path = out_path or scratch_path(spark, "fraud-features")
    design, _ = fraud_design(spark, data_dir, f"{path}/vocabulary")
    return design


FRAUD_FEATURES_SQL = """
SELECT company_id, is_fraud AS label,
       CASE WHEN bank_account_type = 'checking' THEN 1 ELSE 0 END AS checking,
       num_bank_account_changes, num_accountants, num_nacha_errors
FROM companies
"""


def stratified_split(df: DataFrame, key: str, label: str, fraction: float = 0.3,
                     seed: int = 22) -> DataFrame:
    """Flag exactly round(fraction * n) rows of each class as test (half up).

    Rows are ordered within their class by a hash of (key, seed), so the
    split depends only on the key and the seed.  The order is a global
    ranked layout (no single-task window); one count per class comes back
    to the driver.
    """
    ordered = sorted_ordinal(df.select(key, label).withColumn("_h", hash_order(F.col(key), seed)),
                             [label, "_h", key], "_o")
    bounds = ordered.groupBy(label).agg(F.min("_o").alias("_s"), F.count("*").alias("_n"))
    cut = F.floor(F.col("_n") * F.lit(fraction) + F.lit(0.5))
    return ordered.join(bounds, label).select(
        key, label, (F.col("_o") - F.col("_s") < cut).alias("is_test"))


def fraud_stratified_split(spark: SparkSession, data_dir: str, fraction: float = 0.3,
                           seed: int = 22) -> DataFrame:
    """Train/test assignment of companies keeping the fraud share in both."""
    return stratified_split(_companies(spark, data_dir), "company_id", "is_fraud", fraction,
                            seed).select("company_id", F.col("is_fraud").cast("int"), "is_test")


def is_training_company(company_id):
    return company_id % 10 >= 3


def company_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    companies = _companies(spark, data_dir)
    stats = fit_mean_std(companies.where(is_training_company(F.col("company_id"))), COUNTS)
    return companies.select("company_id", "is_fraud",
                            *impute_standardize(companies, stats, Z_NAMES))


def company_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts imputed with training means and standardised with training statistics."""
    return company_scaling(spark, data_dir).drop("is_fraud")


COMPANY_FEATURE_SCALING_SQL = """
WITH t AS (SELECT * FROM companies WHERE company_id % 10 >= 3),
s AS (SELECT avg(num_bank_account_changes) AS m1, stddev_pop(num_bank_account_changes) AS s1,
             avg(num_accountants) AS m2, stddev_pop(num_accountants) AS s2,
             avg(num_nacha_errors) AS m3, stddev_pop(num_nacha_errors) AS s3 FROM t)
SELECT company_id,
  CASE WHEN s1 = 0 THEN 0 ELSE (coalesce(num_bank_account_changes, m1) - m1) / s1 END AS z_changes,
  CASE WHEN s2 = 0 THEN 0 ELSE (coalesce(num_accountants, m2) - m2) / s2 END AS z_accountants,
  CASE WHEN s3 = 0 THEN 0 ELSE (coalesce(num_nacha_errors, m3) - m3) / s3 END AS z_nacha
FROM companies CROSS JOIN s
"""


def fraud_enn_clean(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Training companies whose k nearest neighbours mostly carry the other label are dropped."""
    scaled = company_scaling(spark, data_dir).where(is_training_company(F.col("company_id")))
    return neighbour_disagreement(scaled, "company_id", list(Z_NAMES.values()), "is_fraud", k)


FRAUD_ENN_CLEAN_SQL = """
WITH t AS (SELECT * FROM companies WHERE company_id % 10 >= 3),
s AS (SELECT avg(num_bank_account_changes) AS m1, stddev_pop(num_bank_account_changes) AS s1,
             avg(num_accountants) AS m2, stddev_pop(num_accountants) AS s2,
             avg(num_nacha_errors) AS m3, stddev_pop(num_nacha_errors) AS s3 FROM t),
z AS (SELECT company_id, is_fraud,
  CASE WHEN s1 = 0 THEN 0 ELSE (coalesce(num_bank_account_changes, m1) - m1) / s1 END AS a1,
  CASE WHEN s2 = 0 THEN 0 ELSE (coalesce(num_accountants, m2) - m2) / s2 END AS a2,
  CASE WHEN s3 = 0 THEN 0 ELSE (coalesce(num_nacha_errors, m3) - m3) / s3 END AS a3
  FROM t CROSS JOIN s),
p AS (SELECT a.company_id, a.is_fraud, b.is_fraud AS nf,
        row_number() OVER (PARTITION BY a.company_id ORDER BY
          sqrt(pow(a.a1 - b.a1, 2) + pow(a.a2 - b.a2, 2) + pow(a.a3 - b.a3, 2)), b.company_id) AS r
      FROM z a JOIN z b ON a.company_id <> b.company_id)
SELECT company_id, is_fraud, CAST(count_if(nf <> is_fraud) AS INTEGER) AS n_disagree,
       count_if(nf <> is_fraud) < 2 AS kept
FROM p WHERE r <= 3 GROUP BY company_id, is_fraud
"""


def _contiguous_folds(df: DataFrame, order: str, k: int) -> DataFrame:
    """Fold 0..k-1 of contiguous runs in ``order``; the first n mod k folds get one more row."""
    ranked = sorted_ordinal(df, [order], "_o")
    n = ranked.count()
    base, extra = divmod(n, k)
    i = F.col("_o") - 1
    big = F.lit(extra * (base + 1))
    fold = F.when(i < big, F.floor(i / F.lit(base + 1))).otherwise(
        F.lit(extra) + F.floor((i - big) / F.lit(max(base, 1))))
    return ranked.withColumn("fold", fold.cast("int")).drop("_o")


def roc_points(scored: DataFrame, fold: str, label: str, score: str) -> DataFrame:
    """ROC points and trapezoid area per fold.

    For each distinct score s (descending) fpr and tpr are the shares of
    negatives and positives scoring >= s, after a start point (+inf, 0, 0).
    Only per-(fold, score) counts are windowed, never raw rows.
    """
    counts = scored.groupBy(fold, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    totals = counts.groupBy(fold).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    w = Window.partitionBy(fold).orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    cum = counts.select(fold, F.col(score).cast("double").alias("threshold"),
                        F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"))
    start = totals.select(fold, F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long")
                          .alias("tp"), F.lit(0).cast("long").alias("fp"))
    pts = cum.unionByName(start).join(totals, fold)
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    pts = pts.select(fold, "threshold",
                     F.when(ok, F.col("fp") / F.col("N")).alias("fpr"),
                     F.when(ok, F.col("tp") / F.col("P")).alias("tpr"))
    wo = Window.partitionBy(fold).orderBy(F.col("threshold").desc())
    area = pts.select(fold, ((F.col("fpr") - F.lag("fpr").over(wo))
                             * (F.col("tpr") + F.lag("tpr").over(wo)) / 2).alias("a"))
    auc = area.groupBy(fold).agg(F.sum("a").alias("auc"))
    return pts.join(auc, fold).select(F.col(fold).cast("int").alias("fold"), "threshold", "fpr",
                                      "tpr", "auc")


def rule_score(companies: DataFrame) -> DataFrame:
    return companies.select(
        "company_id", "is_fraud",
        (F.coalesce("num_nacha_errors", F.lit(0)) + F.coalesce("num_bank_account_changes", F.lit(0)))
        .alias("score"))


def fraud_rule_roc(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """ROC curve and AUC per contiguous fold of a simple count-based risk rule."""
    scored = _contiguous_folds(rule_score(_companies(spark, data_dir)), "company_id", k)
    return roc_points(scored, "fold", "is_fraud", "score")


FRAUD_RULE_ROC_SQL = """
WITH s AS (SELECT company_id, is_fraud,
             coalesce(num_nacha_errors, 0) + coalesce(num_bank_account_changes, 0) AS score,
             row_number() OVER (ORDER BY company_id) - 1 AS i, count(*) OVER () AS n FROM companies),
f AS (SELECT *, n // 3 AS b, n % 3 AS e FROM s),
g AS (SELECT *, CASE WHEN i < e * (b + 1) THEN i // (b + 1)
                     ELSE e + (i - e * (b + 1)) // b END AS fold FROM f),
c AS (SELECT fold, CAST(score AS DOUBLE) AS threshold, count_if(is_fraud = 1) AS pos,
             count_if(is_fraud <> 1) AS neg FROM g GROUP BY fold, score),
t AS (SELECT fold, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY fold),
p AS (SELECT fold, threshold, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM c
      WINDOW w AS (PARTITION BY fold ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING)
      UNION ALL SELECT fold, 'Infinity'::DOUBLE, 0, 0 FROM t),
q AS (SELECT p.fold, threshold, CASE WHEN P > 0 AND N > 0 THEN fp / N END AS fpr,
             CASE WHEN P > 0 AND N > 0 THEN tp / P END AS tpr FROM p JOIN t USING (fold)),
a AS (SELECT fold, sum(x) AS auc FROM (
        SELECT fold, (fpr - lag(fpr) OVER (PARTITION BY fold ORDER BY threshold DESC))
               * (tpr + lag(tpr) OVER (PARTITION BY fold ORDER BY threshold DESC)) / 2 AS x FROM q)
      GROUP BY fold)
SELECT CAST(q.fold AS INTEGER) AS fold, threshold, fpr, tpr, auc FROM q JOIN a USING (fold)
"""


def roc_band(points: DataFrame, grid_size: int = 101) -> DataFrame:
    """Mean ROC curve with a population-deviation band over folds.

    Each fold's tpr is linearly interpolated on an even fpr grid (a
    repeated fpr keeps its largest tpr), the value at fpr 0 is forced to 0,
    and the band is mean +/- deviation with only the upper side capped at 1.
    The grid is a fixed-size table, so it is broadcast.
    """
    spark = points.sparkSession
    pts = points.where(F.col("fpr").isNotNull()).groupBy("fold", "fpr").agg(
        F.max("tpr").alias("tpr"))
    w = Window.partitionBy("fold").orderBy("fpr")
    seg = pts.select("fold", F.col("fpr").alias("x0"), F.col("tpr").alias("y0"),
                     F.lead("fpr").over(w).alias("x1"), F.lead("tpr").over(w).alias("y1"))
    seg = seg.withColumn("x1", F.coalesce("x1", "x0")).withColumn("y1", F.coalesce("y1", "y0"))
    grid = spark.createDataFrame([(i, i / (grid_size - 1)) for i in range(grid_size)],
                                 "gi int, g double")
    hit = seg.join(F.broadcast(grid), (F.col("g") >= F.col("x0")) & (F.col("g") <= F.col("x1")))
    val = F.when(F.col("x1") > F.col("x0"), F.col("y0") + (F.col("g") - F.col("x0")) * (
        F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0"))).otherwise(F.col("y1"))
    per_fold = hit.groupBy("fold", "gi", "g").agg(F.max_by(val, F.col("x0")).alias("tpr"))
    per_fold = per_fold.withColumn("tpr", F.when(F.col("gi") == 0, F.lit(0.0)).otherwise(
        F.col("tpr")))
    band = per_fold.groupBy("gi", "g").agg(F.avg("tpr").alias("mean_tpr"),
                                           F.stddev_pop("tpr").alias("std_tpr"))
    return band.select(F.col("g").alias("fpr"), "mean_tpr", "std_tpr",
                       F.least(F.col("mean_tpr") + F.col("std_tpr"), F.lit(1.0)).alias("upper"),
                       (F.col("mean_tpr") - F.col("std_tpr")).alias("lower"))


def fraud_rule_roc_band(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Mean ROC curve and deviation band across the rule's folds."""
    return roc_band(fraud_rule_roc(spark, data_dir, k))


def risk_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: signal counts weighted by each signal key's fraud rate."""
    signals = _signals(spark, data_dir)
    labels = _companies(spark, data_dir).select("company_id", "is_fraud")
    rates = signals.join(labels, "company_id").groupBy("key").agg(
        F.sum(F.when(F.col("is_fraud") == 1, F.col("n_scores")).otherwise(F.lit(0))).alias("pos"),
        F.sum("n_scores").alias("tot")).select(
        "key", F.when(F.col("tot") != 0, F.col("pos") / F.col("tot")).alias("rate"))
    scored = signals.join(rates, "key").where(F.col("rate").isNotNull())
    per = scored.groupBy("company_id").agg(
        F.sum(F.col("n_scores") * F.col("rate")).alias("weighted"),
        F.sum("n_scores").alias("n"))
    return per.select("company_id", F.col("weighted").cast("double"),
                      F.when(F.col("n") != 0, F.col("weighted") / F.col("n")).alias("mean_rate"))


RISK_WEIGHTED_SCORE_SQL = """
WITH s AS (SELECT company_id, concat_ws('_', coalesce(signal_group, 'NaN'),
             coalesce(metric_type, 'NaN'), coalesce(score_value, 'NaN')) AS key, n_scores
           FROM risk_signals),
r AS (SELECT key, CASE WHEN sum(n_scores) <> 0
             THEN sum(CASE WHEN c.is_fraud = 1 THEN n_scores ELSE 0 END) / sum(n_scores) END AS rate
      FROM s JOIN companies c USING (company_id) GROUP BY key)
SELECT company_id, CAST(sum(n_scores * rate) AS DOUBLE) AS weighted,
       CASE WHEN sum(n_scores) <> 0 THEN sum(n_scores * rate) / sum(n_scores) END AS mean_rate
FROM s JOIN r USING (key) WHERE rate IS NOT NULL GROUP BY company_id
"""


def crosstab_complete(df: DataFrame, col: str, target: str, classes: list, names: list[str]
                      ) -> DataFrame:
    """Counts by value and class, keeping only values seen with every class."""
    wide = df.where(F.col(col).isNotNull()).groupBy(col).pivot(target, classes).count()
    out = wide.select(col, *[F.coalesce(F.col(str(c)), F.lit(0)).cast("long").alias(n)
                             for c, n in zip(classes, names)])
    cond = F.lit(True)
    for n in names:
        cond = cond & (F.col(n) > 0)
    return out.where(cond)


def bank_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies per raw bank account type and label, for types seen with both labels."""
    return crosstab_complete(_companies(spark, data_dir), "bank_account_type", "is_fraud", [0, 1],
                             ["n_legit", "n_fraud"])


BANK_TYPE_CROSSTAB_SQL = """
SELECT bank_account_type, count_if(is_fraud = 0) AS n_legit, count_if(is_fraud = 1) AS n_fraud
FROM companies WHERE bank_account_type IS NOT NULL GROUP BY 1
HAVING count_if(is_fraud = 0) > 0 AND count_if(is_fraud = 1) > 0
"""

CORR_COLUMNS = ["is_fraud"] + COUNTS


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair on pairwise-complete rows (one pass)."""
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(pearson(F.col(a).cast("double"), F.col(b).cast("double"))
                        .alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"{a}__{b}" if i <= j else f"{b}__{a}"
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.col(name).alias("corr")))
    return wide.select(F.inline(F.array(*pairs))).withColumn("abs_corr", F.abs("corr"))


def signal_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations between the label and the company count columns."""
    return corr_matrix(_companies(spark, data_dir), CORR_COLUMNS)


SIGNAL_FEATURE_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
    f"AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}, {b}) END AS corr, "
    f"abs(CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
    f"AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}, {b}) END) AS abs_corr "
    f"FROM companies" for a in CORR_COLUMNS for b in CORR_COLUMNS)

