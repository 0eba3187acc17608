"""Analysis jobs over the stored raw video snapshots of a data folder.

Each function takes a session and the folder holding the tables and returns
the lazy result; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import aggregates as agg
from trendlens.operators import metrics
from trendlens.operators.recommend import content_recommendations as _recommendations
from trendlens.sources.tables import read_table


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_snapshots")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def metric_rows(spark: SparkSession, root: str) -> DataFrame:
    """Analyzed rows without the rank columns."""
    return metrics.metric_rows(snapshots(spark, root))


def channel_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return agg.channel_leaderboard(metric_rows(spark, root))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return agg.summary_stats(metric_rows(spark, root))


def recency_segments(spark: SparkSession, root: str) -> DataFrame:
    return agg.recency_segments(metric_rows(spark, root))


def upload_trend(spark: SparkSession, root: str) -> DataFrame:
    return agg.upload_trend(metric_rows(spark, root))


def trending_keywords(spark: SparkSession, root: str) -> DataFrame:
    return agg.trending_keywords(metric_rows(spark, root), stop_words(spark, root))


def top_keyword_list(spark: SparkSession, root: str) -> DataFrame:
    return agg.top_keyword_list(trending_keywords(spark, root))


def top_videos_by_views(spark: SparkSession, root: str) -> DataFrame:
    return agg.top_videos_by_views(metric_rows(spark, root))


def top_videos_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    return agg.top_videos_by_engagement(metric_rows(spark, root))


def top_video_channel(spark: SparkSession, root: str) -> DataFrame:
    return agg.top_video_channel(metric_rows(spark, root))


def engagement_p90(spark: SparkSession, root: str) -> DataFrame:
    return agg.engagement_p90(metric_rows(spark, root))


def above_p90_engagement(spark: SparkSession, root: str) -> DataFrame:
    return agg.above_p90_engagement(metric_rows(spark, root)).select(
        "niche", "run_at", "video_id", "engagement_rate", "p90")


def engagement_outlier(spark: SparkSession, root: str) -> DataFrame:
    return agg.engagement_outlier(metric_rows(spark, root))


def recent_avg_views(spark: SparkSession, root: str) -> DataFrame:
    return agg.recent_avg_views(metric_rows(spark, root))


def tutorial_lift(spark: SparkSession, root: str) -> DataFrame:
    return agg.tutorial_lift(metric_rows(spark, root))


def content_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return _recommendations(metric_rows(spark, root), stop_words(spark, root))


def coerce_counts(spark: SparkSession, root: str) -> DataFrame:
    from trendlens.operators.current import current_snapshots
    c = metrics.coerce_counts(current_snapshots(snapshots(spark, root)))
    return c.select("niche", "run_at", "video_id", "days_since_published", "view_count", "like_count",
                    "comment_count", "subscriber_count")


def engagement_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metric_rows(spark, root).select("niche", "run_at", "video_id", "engagement_rate", "views_per_day")


def analyzed_videos(spark: SparkSession, root: str) -> DataFrame:
    """The analyzed table (19 columns) of every run, without writing it."""
    return metrics.analyzed_rows(snapshots(spark, root))


def tutorial_flag(spark: SparkSession, root: str) -> DataFrame:
    from trendlens.operators.current import current_snapshots
    return metrics.tutorial_flags(current_snapshots(snapshots(spark, root)))
