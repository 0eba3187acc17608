"""When channels publish, how often, and which of their videos stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.numbers import mean_of_hundredths
from trendlens.functions.time import parse_iso_instant, utc_date
from trendlens.operators.aggregates import named_channel
from trendlens.operators.current import current_snapshots, latest_per_key
from trendlens.operators.quantiles import exact_quantile
from trendlens.operators.ranking import running_counts

CHANNEL = ["niche", "channel_id"]
DAY_MICROS = 86_400 * 1_000_000


def upload_cadence(snapshots: DataFrame, days: int = 90) -> DataFrame:
    """Videos, first and last publish time and median gap in days of every channel in each niche.

    Covers the runs of the niche's last ``days`` days.  Gaps are taken inside each day, then
    between neighbouring days, so no task has to sort all videos of a busy channel.
    """
    newest = snapshots.groupBy("niche").agg(F.max("run_at").alias("_newest"))
    recent = snapshots.join(newest, "niche").where(
        F.unix_micros("run_at") >= F.unix_micros("_newest") - days * DAY_MICROS).select(*snapshots.columns)
    dated = current_snapshots(recent).where(named_channel("channel_id")).select(
        "niche", "video_id", "run_at", "channel_id", parse_iso_instant(F.col("published_at")).alias("published"))
    videos = latest_per_key(dated.where("published is not null"), ["niche", "video_id"], ["run_at"]).select(
        *CHANNEL, "published", F.unix_micros("published").alias("at"), utc_date(F.col("published")).alias("day"))
    videos = videos.checkpoint()
    inside = Window.partitionBy(*CHANNEL, "day").orderBy("at")
    between = Window.partitionBy(*CHANNEL).orderBy("day")
    spans = videos.groupBy(*CHANNEL, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    gaps = videos.select(*CHANNEL, (F.col("at") - F.lag("at").over(inside)).alias("gap")).unionByName(
        spans.select(*CHANNEL, (F.col("first") - F.lag("last").over(between)).alias("gap")))
    median = exact_quantile(gaps, CHANNEL, "gap", 0.5, "_median", spread=True)
    totals = videos.groupBy(*CHANNEL).agg(F.count(F.lit(1)).alias("videos"), F.min("published").alias("first_published"),
                                          F.max("published").alias("last_published"))
    return totals.join(median, CHANNEL, "left").select(
        *CHANNEL, "videos", "first_published", "last_published",
        (F.col("_median") / 1_000_000.0 / 86_400.0).alias("median_gap_days"))


def breakout_videos(rows: DataFrame) -> DataFrame:
    """Each video's daily views against the median of its channel's other videos.

    ``rows`` holds one row per niche and video.  Taking one value out of a sorted list moves its
    median by at most one place, so the three middle values of a channel serve all its videos.
    """
    value = F.col("views_per_day")
    videos = rows.where(named_channel("channel_id")).select("niche", "video_id", "channel_id", "views_per_day").checkpoint()
    counts = videos.where(value.isNotNull()).groupBy(*CHANNEL, "views_per_day").agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.groupBy(*CHANNEL).agg(F.sum("_c").alias("_n"))
    placed = running_counts(counts, CHANNEL, "views_per_day", descending=False).join(totals, CHANNEL)

    def at(place):
        return F.max(F.when((F.col("_before") <= place) & (place < F.col("_before") + F.col("_c")), value))

    half = F.floor(F.col("_n") / 2)
    middle = placed.groupBy(*CHANNEL).agg(F.max("_n").alias("_n"), at(half - 1).alias("_low"), at(half).alias("_mid"),
                                          at(half + 1).alias("_high"))

    def without_own(here, following):
        return F.when(value > F.col(here), F.col(here)).otherwise(F.col(following))

    even = F.col("_n") % 2 == 0
    usual = (F.when(value.isNull() & even, (F.col("_low") + F.col("_mid")) / 2)
             .when(value.isNull(), F.col("_mid"))
             .when(even, without_own("_low", "_mid"))
             .otherwise((without_own("_low", "_mid") + without_own("_mid", "_high")) / 2)).cast("double")
    others = F.coalesce(F.col("_n"), F.lit(0)) - value.isNotNull().cast("bigint")
    found = videos.join(middle, CHANNEL, "left").withColumn("usual_views_per_day", usual)
    return found.select("niche", "video_id", "channel_id", "views_per_day", others.alias("other_videos"), "usual_views_per_day",
                        F.when(F.col("usual_views_per_day") != 0, value / F.col("usual_views_per_day")).alias("times_usual"))


def publish_time_performance(rows: DataFrame) -> DataFrame:
    """Videos, median daily views and mean engagement per niche, UTC weekday (1 is Monday) and hour of publishing."""
    slot = ["niche", "weekday", "hour"]
    seconds = F.unix_seconds(parse_iso_instant(F.col("published_at")))
    # Day 0 of the epoch was a Thursday.
    weekday = F.pmod(F.floor(seconds / 86_400) + 3, F.lit(7)) + 1
    hour = F.floor(F.pmod(seconds, F.lit(86_400)) / 3600)
    timed = rows.where(seconds.isNotNull()).select(
        "niche", weekday.cast("int").alias("weekday"), hour.cast("int").alias("hour"), "views_per_day", "engagement_rate").checkpoint()
    median = exact_quantile(timed, slot, "views_per_day", 0.5, "median_views_per_day", spread=True)
    totals = timed.groupBy(*slot).agg(F.count(F.lit(1)).alias("videos"), mean_of_hundredths(F.col("engagement_rate")).alias("avg_engagement"))
    return totals.join(median, slot, "left").select(*slot, "videos", "median_views_per_day", "avg_engagement")
