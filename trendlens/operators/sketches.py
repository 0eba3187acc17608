"""Bounded-memory estimates: distinct counts, quantiles and frequent words.

Distinct counts use mergeable HLL sketches (exact while a sketch is still in
its small-set mode); quantiles use Spark's approximate percentile with a rank
error far inside one percent; frequent words use a frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.aggregates import named_channel
from trendlens.operators.ranking import top_k
from trendlens.schemas import RUN_KEY

# log2 of the HLL register count: about 0.8% standard error.
HLL_LG_K = 14
# Percentile accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def hll_distinct(value) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).cast("double")


def approx_distinct_channels(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*RUN_KEY).agg(
        hll_distinct(F.when(named_channel(), F.col("channel_title"))).alias("distinct_channels"))


def approx_distinct_videos(snapshots: DataFrame) -> DataFrame:
    """Distinct videos per niche: one sketch per run, merged per niche."""
    per_run = snapshots.groupBy(*RUN_KEY).agg(F.hll_sketch_agg("video_id", HLL_LG_K).alias("_s"))
    return per_run.groupBy("niche").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_s")).cast("double").alias("distinct_videos"))


def approx_median_views(rows: DataFrame) -> DataFrame:
    q = F.percentile_approx("view_count", [0.5, 0.9], PERCENTILE_ACCURACY)
    return rows.groupBy(*RUN_KEY).agg(q.alias("_q")).select(
        *RUN_KEY, F.col("_q")[0].alias("median_views"), F.col("_q")[1].alias("p90_views"))


def approx_engagement_p90(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*RUN_KEY).agg(
        F.percentile_approx("engagement_rate", 0.9, PERCENTILE_ACCURACY).alias("p90"))


# Items a frequent-items sketch tracks per group; its count error is at most
# about 3.5 / (tracked items, rounded up to a power of two) of the group total.
FREQUENT_ITEMS_TRACKED = 10_000


def frequent_words(tokens: DataFrame, k: int = 20, tracked: int = FREQUENT_ITEMS_TRACKED) -> DataFrame:
    """Up to k most frequent words per niche over all runs, from a frequent-items sketch.

    Each task keeps one bounded sketch per niche and sketches are merged after
    the shuffle, so memory does not grow with the number of runs or words.
    Positions follow the estimated count, ties by word.
    """
    top = tokens.groupBy("niche").agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("_top"))
    items = top.select("niche", F.explode("_top").alias("_i")) \
               .select("niche", F.col("_i.item").alias("word"), F.col("_i.count").cast("bigint").alias("count"))
    out = top_k(items, ["niche"], [F.col("count").desc(), F.col("word").asc()], k)
    return out.select("niche", F.col("pos").cast("int"), "word", "count")
