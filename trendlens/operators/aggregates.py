"""Per-run aggregates: recency, summary, weekly uploads, keywords, leaderboards, top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import mean_of_hundredths
from trendlens.functions.text import is_tutorial, title_words
from trendlens.operators.quantiles import exact_quantile
from trendlens.operators.ranking import top_k
from trendlens.schemas import RUN_KEY

AGE_COLUMN = "days_since_published"


def _age():
    return F.col(AGE_COLUMN)


def named_channel(c: str = "channel_title"):
    return F.col(c).isNotNull() & (F.col(c) != "")


def run_profile(rows: DataFrame, by: list[str] = RUN_KEY, min_tutorials: int = 5,
                tutorial_margin: float = 1.1, recent_days: float = 30) -> DataFrame:
    """Every per-run scalar figure in one aggregation (one shuffle for all of them).

    Summary figures, recency counts, the tutorial split, recent views and the
    top video are projections of this table; Catalyst drops the aggregates a
    caller does not select.
    """
    tut = is_tutorial(F.col("title"))
    h = F.round(F.col("engagement_rate") * 100).cast("bigint")
    recent = _age() <= recent_days
    g = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_videos"),
        F.expr("sum(view_count) div count(1)").alias("avg_views"),
        F.max("view_count").alias("max_views"),
        mean_of_hundredths(F.col("engagement_rate")).alias("avg_engagement_rate"),
        F.count_distinct(F.when(named_channel(), F.col("channel_title"))).alias("total_unique_channels"),
        F.count_if(_age() <= 7).alias("last_7_days"),
        F.count_if(_age() <= 30).alias("last_30_days"),
        F.count_if(_age() <= 90).alias("last_90_days"),
        F.count_if(tut).alias("tutorial_count"),
        (F.try_divide(F.sum(F.when(tut, h)), F.count(F.when(tut, h))) / 100.0).alias("tutorial_avg"),
        (F.try_divide(F.sum(F.when(~tut, h)), F.count(F.when(~tut, h))) / 100.0).alias("other_avg"),
        F.count_if(recent).alias("recent_count"),
        F.sum(F.when(recent, F.col("view_count"))).alias("_recent_sum"),
        F.min_by(F.struct("video_id", "channel_title", "view_count"),
                 F.struct(-F.col("view_count"), F.col("video_id"))).alias("top_video"),
        F.max("engagement_rate").alias("top_rate"),
        F.min_by(F.struct("video_id", "title", "engagement_rate"),
                 F.struct(-F.col("engagement_rate"), F.col("video_id"))).alias("top_engaged"))
    fires = ((F.col("tutorial_count") >= min_tutorials) & F.col("other_avg").isNotNull()
             & (F.col("tutorial_avg") > F.col("other_avg") * tutorial_margin))
    return (g.withColumn("fires", F.coalesce(fires, F.lit(False)))
             .withColumn("lift", F.when(F.col("other_avg").isNotNull(),
                                        F.col("tutorial_avg") / F.greatest(F.col("other_avg"), F.lit(0.01))))
             .withColumn("recent_avg_views",
                         F.when(F.col("recent_count") > 0,
                                F.expr("_recent_sum div recent_count")))
             .drop("_recent_sum"))


def recency_segments(rows: DataFrame, by: list[str] = RUN_KEY, profile: DataFrame | None = None) -> DataFrame:
    """Videos with age at most 7, 30 and 90 days (inclusive)."""
    p = run_profile(rows, by) if profile is None else profile
    return p.select(*by, "last_7_days", "last_30_days", "last_90_days")


def upload_trend(rows: DataFrame, by: list[str] = RUN_KEY) -> DataFrame:
    """Uploads per week bucket (floor(age / 7)) over ages up to 90 days."""
    bucket = F.floor(_age() / 7).cast("bigint")
    out = rows.where(_age() <= 90).groupBy(*by, bucket.alias("week_bucket")).agg(
        F.count(F.lit(1)).alias("upload_count"))
    label = F.when(F.col("week_bucket") == 0, F.lit("This week")) \
             .otherwise(F.concat(F.col("week_bucket").cast("string"), F.lit("w ago")))
    return out.select(*by, "week_bucket", label.alias("label"), "upload_count")


def summary_stats(rows: DataFrame, by: list[str] = RUN_KEY, profile: DataFrame | None = None) -> DataFrame:
    """Headline figures per run: count, mean/median/max views, mean rate, distinct channels.

    A run may have very many distinct view counts, so its exact median is
    found by tasks that each hold a slice of them.
    """
    if profile is None:
        # Both the figures and the median read these rows, which are stored without the columns that neither needs.
        rows = rows.select(*by, "video_id", "title", "channel_title", AGE_COLUMN, "view_count", "engagement_rate").checkpoint()
    p = run_profile(rows, by) if profile is None else profile
    median = exact_quantile(rows, by, "view_count", 0.5, "_median", spread=True)
    out = p.join(median, by, "left")
    return out.select(*by, "total_videos", "avg_views",
                      F.col("_median").cast("bigint").alias("median_views"),
                      "max_views", "avg_engagement_rate", "total_unique_channels")


def channel_groups(rows: DataFrame, by: list[str] = RUN_KEY) -> DataFrame:
    """Per run and exact channel title: views, videos, mean rate, subscribers of its top video."""
    return rows.where(named_channel()).groupBy(*by, "channel_title").agg(
        F.sum("view_count").alias("total_views"),
        F.count("video_id").alias("video_count"),
        mean_of_hundredths(F.col("engagement_rate")).alias("avg_engagement"),
        F.min_by("subscriber_count", F.struct(-F.col("view_count"), F.col("video_id"))).alias("subscriber_count"))


def channel_leaderboard(rows: DataFrame, top_n: int = 10, by: list[str] = RUN_KEY) -> DataFrame:
    """The top_n channel titles by total views (ties by title)."""
    g = channel_groups(rows, by)
    out = top_k(g, by, [F.col("total_views").desc(), F.col("channel_title").asc()], top_n)
    return out.select(*by, F.col("pos").cast("int"), "channel_title", "total_views", "video_count",
                      "avg_engagement", "subscriber_count")


def title_tokens(rows: DataFrame, stop_words: DataFrame, by: list[str] = RUN_KEY) -> DataFrame:
    """One row per keyword token occurrence: (by.., video_id, view_count, token_pos, word)."""
    toks = rows.select(*by, "video_id", "view_count",
                       F.posexplode(title_words(F.col("title"))).alias("token_pos", "word"))
    return toks.join(stop_words.select("word"), "word", "left_anti")


def trending_keywords(rows: DataFrame, stop_words: DataFrame, top_n: int = 20,
                      by: list[str] = RUN_KEY) -> DataFrame:
    """The top_n most frequent title words; ties go to the word seen first in
    canonical order (views descending, video_id, token position)."""
    toks = title_tokens(rows, stop_words, by)
    counts = toks.groupBy(*by, "word").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct(-F.col("view_count"), F.col("video_id"), F.col("token_pos"))).alias("_first"))
    out = top_k(counts, by, [F.col("count").desc(), F.col("_first").asc()], top_n)
    return out.select(*by, F.col("pos").cast("int"), "word", "count")


def top_keyword_list(keywords: DataFrame, n: int = 5, by: list[str] = RUN_KEY) -> DataFrame:
    """The first n trending words joined by ', '."""
    first = keywords.where(F.col("pos") <= n).groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("_w"))
    return first.select(*by, F.array_join(F.transform("_w", lambda x: x["word"]), ", ").alias("top_keywords"))


TOP_VIEW_COLUMNS = ["video_id", "title", "channel_title", "view_count", "like_count", "comment_count",
                    "engagement_rate", "days_since_published", "thumbnail_url"]
TOP_ENGAGEMENT_COLUMNS = ["video_id", "title", "channel_title", "view_count", "engagement_rate",
                          "days_since_published"]


def top_videos_by_views(rows: DataFrame, k: int = 10, by: list[str] = RUN_KEY) -> DataFrame:
    out = top_k(rows, by, [F.col("view_count").desc(), F.col("video_id").asc()], k)
    return out.select(*by, F.col("pos").cast("int"), *TOP_VIEW_COLUMNS)


def top_videos_by_engagement(rows: DataFrame, k: int = 10, min_views: int = 1000,
                             by: list[str] = RUN_KEY) -> DataFrame:
    out = top_k(rows.where(F.col("view_count") >= min_views), by,
                [F.col("engagement_rate").desc(), F.col("video_id").asc()], k)
    return out.select(*by, F.col("pos").cast("int"), *TOP_ENGAGEMENT_COLUMNS)


def top_video_channel(rows: DataFrame, by: list[str] = RUN_KEY, profile: DataFrame | None = None) -> DataFrame:
    """Channel and views of the run's single most-viewed video (ties by video_id)."""
    p = run_profile(rows, by) if profile is None else profile
    return p.select(*by, "top_video.video_id", "top_video.channel_title", "top_video.view_count")


def engagement_p90(rows: DataFrame, by: list[str] = RUN_KEY) -> DataFrame:
    return exact_quantile(rows, by, "engagement_rate", 0.9, "p90")


def above_p90_engagement(rows: DataFrame, p90: DataFrame | None = None, by: list[str] = RUN_KEY) -> DataFrame:
    """Rows whose rate is strictly above their run's exact 0.9 quantile."""
    p90 = engagement_p90(rows, by) if p90 is None else p90
    return rows.join(p90, by).where(F.col("engagement_rate") > F.col("p90"))


def engagement_outlier(rows: DataFrame, by: list[str] = RUN_KEY, profile: DataFrame | None = None,
                       q: float = 0.9) -> DataFrame:
    """The most engaging row above the run's exact q-quantile of rate (ties by video_id).

    With the n rates sorted, the interpolated quantile at h = q * (n - 1)
    equals the maximum exactly when position floor(h) lies in the block of
    maximal rates; so a row lies strictly above it iff
    floor(h) < n - (rows at the maximum).  That needs the run profile and one
    count instead of a full quantile.
    """
    p = run_profile(rows, by) if profile is None else profile
    top = p.select(*by, "top_rate")
    at_max = rows.join(top, by).where(F.col("engagement_rate") == F.col("top_rate")) \
                 .groupBy(*by).agg(F.count(F.lit(1)).alias("_at_max"))
    j = p.join(at_max, by)
    above = F.floor(F.lit(q) * (F.col("total_videos") - 1)) < F.col("total_videos") - F.col("_at_max")
    return j.where(above).select(*by, "top_engaged.video_id", "top_engaged.title",
                                 "top_engaged.engagement_rate")


def recent_avg_views(rows: DataFrame, by: list[str] = RUN_KEY, profile: DataFrame | None = None) -> DataFrame:
    """Count and truncated mean views of rows aged at most 30 days; runs without any give none."""
    p = run_profile(rows, by) if profile is None else profile
    return p.where(F.col("recent_count") > 0).select(*by, "recent_count",
                                                     F.col("recent_avg_views").alias("avg_views"))


def tutorial_lift(rows: DataFrame, by: list[str] = RUN_KEY, profile: DataFrame | None = None) -> DataFrame:
    """Mean rate of tutorial titles against the rest, and whether tutorials clearly win."""
    p = run_profile(rows, by) if profile is None else profile
    return p.select(*by, "tutorial_count", "tutorial_avg", "other_avg", "fires", "lift")
