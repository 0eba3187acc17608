"""Exact interpolated quantiles per group from value counts.

Instead of buffering every value of a group in one task, rows are first
counted per distinct value (combined before the shuffle), then a running
count over the sorted distinct values locates the two order statistics
around position q * (n - 1).  The result follows the textbook formula
x[floor h] + (h - floor h) * (x[ceil h] - x[floor h]).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.ranking import running_counts


def exact_quantile(df: DataFrame, by: list[str], value: str, q: float, name: str,
                   spread: bool = False) -> DataFrame:
    """Exact interpolated q-quantile of ``value`` per group.

    ``spread=True`` takes the running counts with the range-partitioned plan
    of ``running_counts``, for groups with very many distinct values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    if spread:
        n = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
        cum = running_counts(counts, by, value, descending=False).join(n, by) \
            .withColumn("_lo", F.col("_before")).withColumn("_hi", F.col("_before") + F.col("_c"))
    else:
        ordered = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = (counts
               .withColumn("_hi", F.sum("_c").over(ordered))
               .withColumn("_n", F.sum("_c").over(Window.partitionBy(*by)))
               .withColumn("_lo", F.col("_hi") - F.col("_c")))
    cum = (cum
           .withColumn("_h", F.lit(q) * (F.col("_n") - 1))
           .withColumn("_fl", F.floor("_h"))
           .withColumn("_ce", F.ceil("_h")))
    at = lambda p: (F.col("_lo") <= F.col(p)) & (F.col(p) < F.col("_hi"))
    picked = cum.groupBy(*by).agg(
        F.max(F.when(at("_fl"), F.col(value))).cast("double").alias("_xf"),
        F.max(F.when(at("_ce"), F.col(value))).cast("double").alias("_xc"),
        F.first("_h").alias("_h"))
    frac = F.col("_h") - F.floor("_h")
    return picked.select(*by, (F.col("_xf") + frac * (F.col("_xc") - F.col("_xf"))).alias(name))
