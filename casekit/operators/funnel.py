"""Funnel transitions and the Bayesian A/B comparison between funnel arms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casekit.functions.stats import normal_cdf, prob_beta_greater

# Where successes and failures of both arms all exceed this, both posteriors are
# so close to normal that their normal approximation is used.
EXACT_LIMIT = 100_000


def funnel_transitions(funnel: DataFrame) -> DataFrame:
    """Successes and failures for every stage pair i < j of each arm.

    ``funnel``: ``(arm, stage_no, n)``, the accounts of an arm reaching a stage.
    Returns ``(arm, from_stage, to_stage, n_from, successes, failures)``.
    """
    a = funnel.select("arm", F.col("stage_no").alias("from_stage"), F.col("n").alias("n_from"))
    b = funnel.select("arm", F.col("stage_no").alias("to_stage"), F.col("n").alias("successes"))
    return a.join(b, "arm").where(F.col("from_stage") < F.col("to_stage")).select(
        "arm", F.col("from_stage").cast("int").alias("from_stage"),
        F.col("to_stage").cast("int").alias("to_stage"),
        F.col("n_from").cast("long").alias("n_from"),
        F.col("successes").cast("long").alias("successes"),
        (F.col("n_from") - F.col("successes")).cast("long").alias("failures"))


def ab_win_probability(funnel: DataFrame, exact_limit: int = EXACT_LIMIT) -> DataFrame:
    """P(A > B) for conversion rates A, B of every arm pair (arm_a < arm_b).

    With uniform priors, A ~ Beta(1 + successes, 1 + failures).  The exact
    probability is a finite sum with one term per success of arm A.  Swapping
    the arms, or successes with failures, turns it into a sum over any of the
    four counts, so the smallest is used.  The terms are exploded into rows so
    the sum runs in parallel.
    Returns ``(arm_a, arm_b, from_stage, to_stage, p_a_better)``.
    """
    t = funnel_transitions(funnel)
    a = t.select(F.col("arm").alias("arm_a"), "from_stage", "to_stage",
                 (F.col("successes") + 1).cast("double").alias("a"),
                 (F.col("failures") + 1).cast("double").alias("b"))
    b = t.select(F.col("arm").alias("arm_b"), "from_stage", "to_stage",
                 (F.col("successes") + 1).cast("double").alias("c"),
                 (F.col("failures") + 1).cast("double").alias("d"))
    keys = ["arm_a", "arm_b", "from_stage", "to_stage"]
    pairs = a.join(b, ["from_stage", "to_stage"]).where(F.col("arm_a") < F.col("arm_b"))

    least = F.least("a", "b", "c", "d")
    sides = [("a", "b", "c", "d", False), ("c", "d", "a", "b", True), ("d", "c", "b", "a", False), ("b", "a", "d", "c", True)]
    turned = None
    for a1, b1, c1, d1, opposite in sides:
        side = F.struct(F.col(a1).alias("a"), F.col(b1).alias("b"), F.col(c1).alias("c"), F.col(d1).alias("d"),
                        F.lit(opposite).alias("opposite"))
        turned = F.when(F.col(a1) == least, side) if turned is None else turned.when(F.col(a1) == least, side)
    exact = pairs.where(least - 1 <= exact_limit).select(*keys, turned.alias("s")).select(
        *keys, "s.*", F.explode(F.sequence(F.lit(0), (F.col("s.a") - 1).cast("int"))).alias("i"))
    exact = exact.groupBy(*keys, "opposite").agg(F.sum(prob_beta_greater(
        F.col("a"), F.col("b"), F.col("c"), F.col("d"), F.col("i").cast("double"))).alias("p"))
    exact = exact.select(*keys, F.when(F.col("opposite"), 1 - F.col("p")).otherwise(F.col("p")).alias("p_a_better"))

    def mean(x, y):
        return x / (x + y)

    def var(x, y):
        return x * y / ((x + y) * (x + y) * (x + y + F.lit(1.0)))

    approx = pairs.where(least - 1 > exact_limit).select(
        *keys, normal_cdf((mean(F.col("a"), F.col("b")) - mean(F.col("c"), F.col("d")))
                          / F.sqrt(var(F.col("a"), F.col("b")) + var(F.col("c"), F.col("d"))))
        .alias("p_a_better"))
    out = exact.unionByName(approx)
    return out.select("arm_a", "arm_b", "from_stage", "to_stage",
                      F.least(F.greatest("p_a_better", F.lit(0.0)), F.lit(1.0)).alias("p_a_better"))
