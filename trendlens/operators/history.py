"""Run-over-run history: view growth, rising videos, keyword and leaderboard movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.time import days_between
from trendlens.operators.ranking import top_k
from trendlens.schemas import RUN_KEY

DAY_MICROS = 86_400_000_000


def subscribers_as_of_run(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` (niche, run_at, video_id, channel_id) with the channel's last count of ``known`` at or before the run.

    Counts and the runs that ask for them form one timeline per channel.  A channel asks once per run, however
    many videos it has there, so even a channel with a large share of all rows has a short timeline.
    """
    rows = rows.select("niche", "run_at", "video_id", "channel_id").checkpoint()
    named = F.coalesce(F.col("channel_id") != "", F.lit(False))
    asked = rows.where(named).select("channel_id", "run_at").distinct()
    nothing = F.lit(None).cast("bigint").alias("subscriber_count")
    timeline = known.select("channel_id", "run_at", "subscriber_count", F.lit(0).alias("_asked")).unionByName(
        asked.select("channel_id", "run_at", nothing, F.lit(1).alias("_asked")))
    so_far = Window.partitionBy("channel_id").orderBy("run_at", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(F.col("_asked") == 0, F.struct("subscriber_count", F.col("run_at").alias("known_at"))), ignorenulls=True).over(so_far)
    answers = timeline.select("channel_id", "run_at", "_asked", last.alias("_k")).where("_asked = 1").select("channel_id", "run_at", "_k.*")
    found = rows.where(named).join(answers, ["channel_id", "run_at"], "left").select(*rows.columns, "subscriber_count", "known_at")
    # Rows without a channel stay out of the join, where they would all meet in one task.
    return found.unionByName(rows.where(~named).select("*", nothing, F.lit(None).cast("timestamp").alias("known_at")))


def video_view_growth(rows: DataFrame, *carried: str) -> DataFrame:
    """Views gained by each video between its consecutive runs within a niche; ``carried`` columns stay."""
    w = Window.partitionBy("niche", "video_id").orderBy("run_at")
    g = rows.select("niche", "video_id", "run_at", "view_count", *carried,
                    F.lag("run_at").over(w).alias("prev_run_at"),
                    F.lag("view_count").over(w).alias("_prev_views"))
    g = g.where(F.col("prev_run_at").isNotNull())
    days = days_between(F.col("run_at"), F.col("prev_run_at"))
    gained = F.col("view_count") - F.col("_prev_views")
    return g.select("niche", "video_id", "run_at", "prev_run_at", "view_count",
                    gained.alias("views_gained"), days.alias("days_between"),
                    F.try_divide(gained, days).alias("gain_per_day"), *carried)


def latest_runs(runs: DataFrame) -> DataFrame:
    """The greatest run_at of each niche."""
    return runs.groupBy("niche").agg(F.max("run_at").alias("run_at"))


def rising_videos(rows: DataFrame, runs: DataFrame, k: int = 10) -> DataFrame:
    """The k videos of each niche's latest run that gained most views since they last appeared.

    ``runs`` holds niche and run_at of all runs; raw rows will do, so that finding the latest reads two columns.
    """
    growth = video_view_growth(rows, "title").join(latest_runs(runs), ["niche", "run_at"], "left_semi")
    out = top_k(growth, ["niche"], [F.col("views_gained").desc(), F.col("video_id").asc()], k)
    return out.select("niche", "run_at", F.col("pos").cast("int"), "video_id", "title", "prev_run_at",
                      "view_count", "views_gained")


def video_first_seen(rows: DataFrame) -> DataFrame:
    """Per niche and video: first and last run, number of runs, peak views, latest channel."""
    return rows.groupBy("niche", "video_id").agg(
        F.max_by("channel_id", "run_at").alias("channel_id"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
        # Analyzed rows are unique per (niche, run_at, video_id): rows = distinct runs.
        F.count(F.lit(1)).alias("runs"),
        F.max("view_count").alias("max_views"))


def previous_runs(runs: DataFrame) -> DataFrame:
    """(niche, run_at, prev_run_at): the niche's greatest earlier run in ``runs``."""
    w = Window.partitionBy("niche").orderBy("run_at")
    return runs.select("niche", "run_at").distinct().withColumn("prev_run_at", F.lag("run_at").over(w))


def keyword_trend_changes(keywords: DataFrame) -> DataFrame:
    """Each run's trending words against the niche's previous run with keywords."""
    prev = previous_runs(keywords)
    cur = keywords.join(prev, RUN_KEY)
    old = keywords.select("niche", F.col("run_at").alias("prev_run_at"), "word",
                          F.col("pos").alias("prev_pos"), F.col("count").alias("prev_count"))
    j = cur.join(old, ["niche", "prev_run_at", "word"], "left")
    return j.select("niche", "run_at", "pos", "word", "count", F.col("prev_pos").cast("int"),
                    (F.col("prev_pos") - F.col("pos")).cast("int").alias("pos_change"), "prev_count",
                    F.col("prev_pos").isNull().alias("is_new"))


def channel_leaderboard_history(leaderboard: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's leaderboard with movement against the niche's previous run."""
    prev = previous_runs(runs)
    cur = leaderboard.join(prev, RUN_KEY)
    old = leaderboard.select("niche", F.col("run_at").alias("prev_run_at"), "channel_title",
                             F.col("pos").alias("prev_pos"), F.col("total_views").alias("_prev_views"))
    j = cur.join(old, ["niche", "prev_run_at", "channel_title"], "left")
    return j.select("niche", "run_at", "pos", "channel_title", "total_views",
                    F.col("prev_pos").cast("int"),
                    (F.col("prev_pos") - F.col("pos")).cast("int").alias("pos_change"),
                    (F.col("total_views") - F.col("_prev_views")).alias("views_change"))


def channel_subscriber_history(stats: DataFrame) -> DataFrame:
    """Subscriber counts per channel across a niche's runs, with the change since the last lookup."""
    w = Window.partitionBy("niche", "channel_id").orderBy("run_at")
    h = stats.select("niche", "channel_id", "run_at", "subscriber_count",
                     F.lag("run_at").over(w).alias("prev_run_at"),
                     F.lag("subscriber_count").over(w).alias("prev_subscribers"))
    return h.withColumn("change", F.col("subscriber_count") - F.col("prev_subscribers"))


def rising_channels(rows: DataFrame, runs: DataFrame, k: int = 10) -> DataFrame:
    """The k channel titles of each niche's latest run whose total views grew most since
    the niche's previous run (titles present in both runs; ties by title).

    ``runs`` holds niche and run_at of all runs.  Only the rows of the two runs compared are grouped, in one pass.
    """
    from trendlens.operators.aggregates import channel_groups
    pairs = latest_runs(runs).join(previous_runs(runs), ["niche", "run_at"]).where(F.col("prev_run_at").isNotNull())
    compared = pairs.select("niche", F.explode(F.array("run_at", "prev_run_at")).alias("run_at"))
    groups = channel_groups(rows.join(compared, ["niche", "run_at"], "left_semi")).select("niche", "run_at", "channel_title", "total_views")
    both = groups.groupBy("niche", "channel_title").agg(
        F.max("run_at").alias("run_at"), F.min("run_at").alias("prev_run_at"),
        F.max_by("total_views", "run_at").alias("total_views"), F.min_by("total_views", "run_at").alias("prev_total_views"))
    grown = both.where("run_at > prev_run_at").withColumn("views_gained", F.col("total_views") - F.col("prev_total_views"))
    out = top_k(grown, ["niche"], [F.col("views_gained").desc(), F.col("channel_title").asc()], k)
    return out.select("niche", "run_at", F.col("pos").cast("int"), "channel_title", "total_views", "prev_run_at",
                      "prev_total_views", "views_gained")


def daily_view_gains(rows: DataFrame) -> DataFrame:
    """Views that each niche's videos gain per UTC day, from appearances that may be days apart.

    What a video gains between two neighbouring appearances is spread evenly over the time between them.  Appearances
    without views are failed counts and are skipped.  A niche's days add up to the last less the first count of all its videos.
    """
    seen = rows.where("view_count > 0").select("niche", "video_id", F.unix_micros("run_at").alias("t"), F.col("view_count").alias("v"))
    order = Window.partitionBy("niche", "video_id").orderBy("t")
    spans = seen.withColumn("t0", F.lag("t").over(order)).withColumn("v0", F.lag("v").over(order)).where("t > t0")
    day = lambda t: F.floor(t / F.lit(DAY_MICROS))
    each = spans.withColumn("d", F.explode(F.sequence(day(F.col("t0")), day(F.col("t") - 1))))
    inside = F.least("t", (F.col("d") + 1) * DAY_MICROS) - F.greatest("t0", F.col("d") * DAY_MICROS)
    share = (F.col("v") - F.col("v0")) * (inside / (F.col("t") - F.col("t0")))
    # A video counts once in a day in which one span ends and the next begins; its rows lie together already.
    per_video = each.groupBy("niche", "video_id", "d").agg(F.sum(share).alias("gained"))
    out = per_video.groupBy("niche", "d").agg(F.sum("gained").alias("views_gained"), F.count("*").alias("videos"))
    return out.select("niche", F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "views_gained", "videos")
