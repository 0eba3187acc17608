"""History, comparison, quality, sketch and identity jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import aggregates as agg
from trendlens.operators import compare, forecast, history, jumps, publishing, quality, sketches, themes, word_sets
from trendlens.operators.current import current_snapshots
from trendlens.operators.identity import channel_components
from trendlens.operators.metrics import newest_metric_rows
from trendlens.plans.analysis import metric_rows, snapshots, stop_words
from trendlens.session import job_dir, shared_root
from trendlens.sources import payloads
from trendlens.sources.tables import read_table


def video_view_growth(spark: SparkSession, root: str) -> DataFrame:
    return history.video_view_growth(metric_rows(spark, root))


def rising_videos(spark: SparkSession, root: str) -> DataFrame:
    return history.rising_videos(metric_rows(spark, root), snapshots(spark, root))


def video_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return history.video_first_seen(metric_rows(spark, root))


def keyword_trend_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.keyword_trend_changes(agg.trending_keywords(metric_rows(spark, root), stop_words(spark, root)))


def channel_leaderboard_history(spark: SparkSession, root: str) -> DataFrame:
    rows = metric_rows(spark, root)
    return history.channel_leaderboard_history(agg.channel_leaderboard(rows), rows)


def channel_subscriber_history(spark: SparkSession, root: str) -> DataFrame:
    return history.channel_subscriber_history(payloads.channel_stats(read_table(spark, root, "channel_responses")))


def subscribers_as_of_run(spark: SparkSession, root: str) -> DataFrame:
    """Each video with its channel's last known subscriber count at its run."""
    shared_root(spark)
    known = payloads.known_subscribers(read_table(spark, root, "channel_responses"))
    return history.subscribers_as_of_run(current_snapshots(snapshots(spark, root)), known)


def daily_view_gains(spark: SparkSession, root: str) -> DataFrame:
    """Views that each niche's videos gain per day."""
    return history.daily_view_gains(metric_rows(spark, root))


def cross_niche_channels(spark: SparkSession, root: str) -> DataFrame:
    return compare.cross_niche_channels(metric_rows(spark, root))


def channel_concentration(spark: SparkSession, root: str) -> DataFrame:
    return compare.channel_concentration(metric_rows(spark, root))


def niche_comparison(spark: SparkSession, root: str) -> DataFrame:
    return compare.niche_comparison(agg.run_profile(metric_rows(spark, root)))


def engagement_by_search_keyword(spark: SparkSession, root: str) -> DataFrame:
    return compare.engagement_by_search_keyword(metric_rows(spark, root))


def keyword_lift(spark: SparkSession, root: str) -> DataFrame:
    rows = metric_rows(spark, root)
    return compare.keyword_lift(rows, agg.trending_keywords(rows, stop_words(spark, root)))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(snapshots(spark, root))


def validate_raw_videos(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the findings table and read it back; the raw table is only read."""
    out = out or job_dir(spark, "raw_video_findings")
    quality.invalid_cells(snapshots(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def approx_distinct_channels(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_channels(metric_rows(spark, root))


def approx_distinct_videos(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_videos(snapshots(spark, root))


def approx_median_views(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_median_views(metric_rows(spark, root))


def approx_engagement_p90(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_engagement_p90(metric_rows(spark, root))


def approx_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    return sketches.frequent_words(agg.title_tokens(metric_rows(spark, root), stop_words(spark, root)))


def channel_identity_components(spark: SparkSession, root: str) -> DataFrame:
    return channel_components(snapshots(spark, root))


def rising_channels(spark: SparkSession, root: str) -> DataFrame:
    return history.rising_channels(metric_rows(spark, root), snapshots(spark, root))


def channel_upload_cadence(spark: SparkSession, root: str) -> DataFrame:
    shared_root(spark)
    return publishing.upload_cadence(snapshots(spark, root))


def breakout_videos(spark: SparkSession, root: str) -> DataFrame:
    shared_root(spark)
    return publishing.breakout_videos(newest_metric_rows(snapshots(spark, root)))


def publish_time_performance(spark: SparkSession, root: str) -> DataFrame:
    shared_root(spark)
    return publishing.publish_time_performance(newest_metric_rows(snapshots(spark, root)))


def forecast_video_views(spark: SparkSession, root: str) -> DataFrame:
    """Views that each video was expected to have at its appearances of the last 30 days."""
    shared_root(spark)
    return forecast.forecast_video_views(metric_rows(spark, root))


def title_themes(spark: SparkSession, root: str) -> DataFrame:
    """Main themes behind all titles, with their videos, views and engagement from run to run."""
    shared_root(spark)
    rows = metric_rows(spark, root).select("niche", "run_at", "title", "view_count", "engagement_rate").checkpoint()
    return themes.theme_trends(rows, themes.assign_themes(rows, stop_words(spark, root)))


def title_word_sets(spark: SparkSession, root: str) -> DataFrame:
    """Words that stand together in titles, with the engagement of these titles against all others of the niche."""
    shared_root(spark)
    return word_sets.title_word_sets(newest_metric_rows(snapshots(spark, root)), stop_words(spark, root))


def view_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Moments when a video's views suddenly grew faster or slower than before."""
    return jumps.view_jumps(metric_rows(spark, root))
