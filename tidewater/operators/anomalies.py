"""Outliers by the interquartile-range rule, per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quartile sketch: error at most 1/ACCURACY of the group size.
QUARTILE_ACCURACY = 10000


def flag_iqr_outliers(df: DataFrame, value: str, by: str, k: float = 1.5, name: str = "is_anomaly") -> DataFrame:
    """``name`` is true when ``value`` lies below Q1 - k*IQR or above Q3 + k*IQR of its
    ``by`` group. Quartiles come from a mergeable quantile sketch (partial aggregation),
    so a dominant group never has to be sorted in one task."""
    q = df.groupBy(by).agg(
        F.percentile_approx(F.col(value).cast("double"), [0.25, 0.75], QUARTILE_ACCURACY).alias("__q"))
    q = q.select(by, F.col("__q")[0].alias("__q1"), F.col("__q")[1].alias("__q3"))
    j = df.join(q, df[by].eqNullSafe(q[by]), "left").drop(q[by])
    iqr = F.col("__q3") - F.col("__q1")
    v = F.col(value).cast("double")
    flag = F.coalesce((v < F.col("__q1") - F.lit(k) * iqr) | (v > F.col("__q3") + F.lit(k) * iqr), F.lit(False))
    return j.withColumn(name, flag).drop("__q1", "__q3")
