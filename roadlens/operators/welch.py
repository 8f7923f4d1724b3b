"""Welch's unequal-variance two-sample t-test as one aggregation pass.

Only the count, mean and sample variance of each sample are aggregated;
samples are never collected.  With ``v = s^2 / n`` (Welch, Biometrika 34, 1947):

    t  = (mean_a - mean_b) / sqrt(v_a + v_b)
    df = (v_a + v_b)^2 / (v_a^2 / (n_a - 1) + v_b^2 / (n_b - 1))
    p  = two-sided tail of Student's t with df degrees of freedom
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.stats import student_t_two_sided_p


def welch_t_test(df: DataFrame, group: str, value: str, a: str, b: str,
                 alpha: float = 0.05) -> DataFrame:
    """One row: n_a, n_b, mean_a, mean_b, t, df, p_value, significant.

    Samples are the non-NULL ``value`` of rows whose ``group`` equals ``a``
    (resp. ``b``) exactly.  Means are NULL for an empty sample; t, df, p and
    the decision are NULL when a sample has fewer than two values or both
    variances are zero.  The decision uses the unrounded p.
    """
    g, v = F.col(group), F.col(value).cast("double")
    in_a, in_b = F.when(g == F.lit(a), v), F.when(g == F.lit(b), v)
    stats = (df.where(g.isin(a, b) & v.isNotNull())
               .agg(F.count(in_a).alias("n_a"), F.count(in_b).alias("n_b"),
                    F.avg(in_a).alias("mean_a"), F.avg(in_b).alias("mean_b"),
                    F.var_samp(in_a).alias("s2_a"), F.var_samp(in_b).alias("s2_b")))
    va = F.col("s2_a") / F.col("n_a")
    vb = F.col("s2_b") / F.col("n_b")
    testable = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((va + vb) > 0)
    t = F.when(testable, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(va + vb))
    dof = F.when(testable, (va + vb) * (va + vb)
                 / (va * va / (F.col("n_a") - 1) + vb * vb / (F.col("n_b") - 1)))
    out = stats.select("n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.alias("df"))
    out = out.withColumn("p_value", student_t_two_sided_p(F.col("t"), F.col("df")))
    return out.withColumn("significant", F.col("p_value") < F.lit(alpha))
