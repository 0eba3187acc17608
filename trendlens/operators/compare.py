"""Comparisons across channels, phrases and niches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.numbers import mean_of_hundredths
from trendlens.functions.time import utc_date
from trendlens.operators.aggregates import named_channel
from trendlens.operators.ranking import top_k
from trendlens.schemas import RUN_KEY


def cross_niche_channels(rows: DataFrame) -> DataFrame:
    """Channels with videos in two or more niches on the same UTC run day."""
    r = rows.where(F.col("channel_id").isNotNull() & (F.col("channel_id") != "")) \
            .withColumn("run_day", utc_date(F.col("run_at")))
    g = r.groupBy("run_day", "channel_id").agg(
        F.count_distinct("niche").alias("niche_count"),
        F.count_distinct("video_id").alias("video_count"),
        F.sum("view_count").alias("total_views"))
    return g.where(F.col("niche_count") >= 2)


def channel_concentration(rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Share of a run's views held by its largest channel, its ten largest, and the HHI."""
    groups = rows.where(named_channel()).groupBy(*RUN_KEY, "channel_title").agg(
        F.sum("view_count").alias("_g"))
    per_run = groups.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("channels"),
        F.sum("_g").alias("total_views"),
        F.max("_g").alias("_top"),
        F.sum(F.col("_g").cast("double") * F.col("_g").cast("double")).alias("_sq"))
    top = top_k(groups, RUN_KEY, [F.col("_g").desc(), F.col("channel_title").asc()], top_n) \
        .groupBy(*RUN_KEY).agg(F.sum("_g").alias("_top10"))
    j = per_run.join(top, RUN_KEY)
    total = F.col("total_views").cast("double")
    share = lambda c: F.when(F.col("total_views") != 0, c / total)
    return j.select(*RUN_KEY, "channels", "total_views", share(F.col("_top")).alias("top_share"),
                    share(F.col("_top10")).alias("top10_share"),
                    F.when(F.col("total_views") != 0, F.col("_sq") / (total * total)).alias("hhi"))


def niche_comparison(summary: DataFrame) -> DataFrame:
    """Niches side by side per UTC run day (a niche's later run that day), with ranks."""
    s = summary.select(*RUN_KEY, "total_videos", "avg_views", "avg_engagement_rate").withColumn("run_day", utc_date(F.col("run_at")))
    latest = s.groupBy("run_day", "niche").agg(F.max_by(F.struct(*s.columns), "run_at").alias("_s")) \
              .select("_s.*")
    day = Window.partitionBy("run_day")
    return latest.select(
        "run_day", "niche", "run_at", "total_videos", "avg_views", "avg_engagement_rate",
        F.rank().over(day.orderBy(F.col("avg_views").desc())).cast("bigint").alias("views_rank"),
        F.rank().over(day.orderBy(F.col("avg_engagement_rate").desc())).cast("bigint").alias("engagement_rank"))


def engagement_by_search_keyword(rows: DataFrame) -> DataFrame:
    """Videos, views and exact mean engagement per search phrase of a run (NULL is one group)."""
    return rows.groupBy(*RUN_KEY, "search_keyword").agg(
        F.count(F.lit(1)).alias("video_count"),
        F.sum("view_count").alias("total_views"),
        mean_of_hundredths(F.col("engagement_rate")).alias("avg_engagement"))


def keyword_lift(rows: DataFrame, keywords: DataFrame) -> DataFrame:
    """Mean engagement of titles with each trending word against titles without it."""
    from trendlens.functions.text import title_words
    h = F.round(F.col("engagement_rate") * 100).cast("bigint")
    words = rows.select(*RUN_KEY, "video_id", h.alias("_h"),
                        F.explode(F.array_distinct(title_words(F.col("title")))).alias("word"))
    kw = keywords.select(*RUN_KEY, "pos", "word")
    with_word = words.join(kw, RUN_KEY + ["word"]).groupBy(*RUN_KEY, "pos", "word").agg(
        F.count(F.lit(1)).alias("videos_with"), F.sum("_h").alias("_sum_with"))
    totals = rows.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("_n"), F.sum(h).alias("_sum"))
    j = kw.join(with_word, RUN_KEY + ["pos", "word"], "left").join(totals, RUN_KEY)
    n_with = F.coalesce(F.col("videos_with"), F.lit(0).cast("bigint"))
    s_with = F.coalesce(F.col("_sum_with"), F.lit(0).cast("bigint"))
    avg_with = F.try_divide(s_with, n_with) / 100.0
    avg_without = F.try_divide(F.col("_sum") - s_with, F.col("_n") - n_with) / 100.0
    return j.select(*RUN_KEY, "pos", "word", n_with.alias("videos_with"),
                    avg_with.alias("avg_with"), avg_without.alias("avg_without"),
                    F.when(avg_without.isNotNull(), avg_with / F.greatest(avg_without, F.lit(0.01))).alias("lift"))
