"""Ranks and per-group top-k.

A group may be huge (one run holding a large share of all rows), so ``rank_desc``
counts rows per distinct value, range-partitions the counts over tasks, takes
running counts inside each task plus the totals of the earlier tasks, and joins
the resulting rank back by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(value: str, descending: bool) -> Column:
    return F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()


def running_counts(counts: DataFrame, by: list[str], value: str, descending: bool) -> DataFrame:
    """For rows (by.., value, _c): add ``_before``, the number of rows of the group that
    come strictly before ``value`` in the given order.

    The counts are range-partitioned on (group, value) and checkpointed, so
    each task holds a bounded slice of even the largest group and every later
    step sees the same slices.  Equal keys never straddle two slices.
    """
    order = _order(value, descending)
    ranged = counts.repartitionByRange(*[F.col(b) for b in by], order) \
                   .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy("_slice", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_c").over(local_w), F.lit(0).cast("bigint")))
    totals = ranged.groupBy("_slice", *by).agg(F.sum("_c").alias("_t"))
    off_w = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *by, F.coalesce(F.sum("_t").over(off_w), F.lit(0).cast("bigint")).alias("_off"))
    return local.join(offsets, ["_slice", *by]) \
                .select(*by, value, "_c", (F.col("_off") + F.col("_local")).alias("_before"))


def rank_desc(df: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """1 plus the number of rows of the group with a strictly greater value; NULLs rank last."""
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    ranks = running_counts(counts, by, value, descending=True) \
        .select(*[F.col(b).alias(f"_r_{b}") for b in by], F.col(value).alias("_r_v"),
                (F.col("_before") + 1).alias(name))
    cond = [df[b].eqNullSafe(ranks[f"_r_{b}"]) for b in by] + [df[value].eqNullSafe(ranks["_r_v"])]
    return df.join(ranks, cond, "left").drop(*[f"_r_{b}" for b in by], "_r_v")


def ranks_desc(df: DataFrame, by: list[str], names: dict[str, str]) -> DataFrame:
    """``rank_desc`` for several values (column: name of its rank) from one pass over ``df``.

    Whole numbers and fractions are counted in one table, each in a field of its own.
    """
    types = dict(df.dtypes)
    def value(c: str) -> Column:
        exact = types[c] in ("tinyint", "smallint", "int", "bigint")
        return F.struct(F.when(F.lit(exact), F.col(c).cast("bigint")).alias("whole"), F.when(F.lit(not exact), F.col(c).cast("double")).alias("real"))

    each = df.select(*by, F.inline(F.array(*[F.struct(F.lit(i).alias("_which"), value(c).alias("_v")) for i, c in enumerate(names)])))
    counts = each.groupBy(*by, "_which", "_v").agg(F.count(F.lit(1)).alias("_c"))
    placed = running_counts(counts, by + ["_which"], "_v", descending=True).checkpoint()
    for i, (c, name) in enumerate(names.items()):
        ranks = placed.where(F.col("_which") == i).select(*[F.col(b).alias(f"_r_{b}") for b in by], F.col("_v").alias("_r_v"),
                                                          (F.col("_before") + 1).alias(name))
        cond = [F.col(b).eqNullSafe(F.col(f"_r_{b}")) for b in by] + [value(c).eqNullSafe(F.col("_r_v"))]
        df = df.join(ranks, cond, "left").drop(*[f"_r_{b}" for b in by], "_r_v")
    return df


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, pos: str = "pos") -> DataFrame:
    """First k rows of each group in ``order``, numbered 1..k in ``pos``.

    ``row_number() <= k`` is planned as a group limit that trims every
    partition to k rows per group before the shuffle, so a huge group costs
    no more than a small one.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)
