"""Report jobs: per-run report tables and the insights document of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.time import utc_date
from trendlens.operators import aggregates as agg
from trendlens.operators import reports
from trendlens.operators.recommend import content_recommendations
from trendlens.operators.briefings import briefing_check as _briefing_check
from trendlens.operators.metrics import metric_rows as _metric_rows
from trendlens.plans.analysis import metric_rows, snapshots, stop_words
from trendlens.schemas import RUN_KEY
from trendlens.session import job_dir, shared_root
from trendlens.sources.files import TIMESTAMP_FORMAT
from trendlens.sources.store import read_runs, write_runs
from trendlens.sources.tables import read_table


class RunSections:
    """The per-run sections every report is built from, sharing one analyzed input."""

    def __init__(self, rows: DataFrame, stops: DataFrame):
        self.rows = rows
        self.profile = agg.run_profile(rows)
        self.summary = agg.summary_stats(rows, profile=self.profile)
        self.recency = agg.recency_segments(rows, profile=self.profile)
        self.top_views = agg.top_videos_by_views(rows)
        self.top_engagement = agg.top_videos_by_engagement(rows)
        self.keywords = agg.trending_keywords(rows, stops)
        self.leaderboard = agg.channel_leaderboard(rows)
        self.uploads = agg.upload_trend(rows)
        self.recommendations = content_recommendations(rows, stops, keywords=self.keywords, profile=self.profile)

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "RunSections":
        """Sections over the analyzed rows of ``root``, materialised once.

        Ten sections read the same rows; a reliable checkpoint in the shared
        folder computes them once and keeps lost executors from forcing the
        de-duplication to run again.
        """
        shared_root(spark)
        rows = metric_rows(spark, root).checkpoint(eager=True)
        return cls(rows, stop_words(spark, root))

    def insights(self) -> DataFrame:
        return reports.insights(self.summary, self.recency, self.top_views, self.top_engagement, self.keywords,
                                self.leaderboard, self.uploads, self.recommendations)


def video_cards(spark: SparkSession, root: str) -> DataFrame:
    return reports.video_cards(metric_rows(spark, root))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    s = RunSections.of(spark, root)
    return reports.chart_series(s.top_views, s.top_engagement, s.keywords, s.leaderboard, s.uploads)


def leaderboard_tables(spark: SparkSession, root: str) -> DataFrame:
    s = RunSections.of(spark, root)
    return reports.leaderboard_tables(s.top_views, s.top_engagement, s.leaderboard)


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    s = RunSections.of(spark, root)
    return reports.executive_summary(s.summary, s.recency, s.top_views)


def briefing_lines(spark: SparkSession, root: str) -> DataFrame:
    s = RunSections.of(spark, root)
    return reports.briefing_lines(s.top_views, s.top_engagement, s.keywords, s.leaderboard, s.recommendations)


def trend_digest(spark: SparkSession, root: str) -> DataFrame:
    s = RunSections.of(spark, root)
    return reports.trend_digest(s.top_views, s.top_engagement, s.keywords, s.summary)


def news_items(spark: SparkSession, root: str) -> DataFrame:
    return reports.news_items(read_table(spark, root, "news_summaries"))


def insights_rows(spark: SparkSession, root: str) -> DataFrame:
    """The insights document rows of every run, without writing them."""
    return RunSections.of(spark, root).insights()


def briefing_check(spark: SparkSession, root: str) -> DataFrame:
    """Format of every written briefing, and the trending keywords of its day's last run that it leaves out."""
    loads, summaries = snapshots(spark, root), read_table(spark, root, "news_summaries")
    last = loads.groupBy("niche", utc_date(F.col("run_at")).alias("report_date")).agg(F.max("run_at").alias("run_at"))
    last = last.join(summaries, ["niche", "report_date"], "left_semi")
    rows = _metric_rows(loads.join(last, RUN_KEY, "left_semi"))
    words = agg.trending_keywords(rows, stop_words(spark, root), top_n=10)
    return _briefing_check(summaries, words.withColumn("report_date", utc_date(F.col("run_at"))))


def group_rows(rows: DataFrame) -> DataFrame:
    """Analyzed rows dealt to the whole table, their niche and their run day, each video once a group.

    Sections are built per ``niche`` and ``run_at``, so a group's name takes the place of the niche
    and all groups share one time.
    """
    day = F.date_format(utc_date(F.col("run_at")), "yyyy-MM-dd")
    group = F.explode(F.array(F.lit("all:"), F.concat(F.lit("niche:"), "niche"), F.concat(F.lit("day:"), day)))
    rest = [c for c in rows.columns if c not in ("niche", "video_id")]
    newest = F.min(F.struct((-F.unix_micros("run_at")).alias("_age"), "niche", *rest)).alias("_row")
    chosen = rows.withColumn("_group", group).groupBy("_group", "video_id").agg(newest)
    kept = [F.timestamp_seconds(F.lit(0)).alias(c) if c == "run_at" else F.col(f"_row.{c}").alias(c) for c in rest]
    return chosen.select(F.col("_group").alias("niche"), "video_id", *kept)


def insights_by_group(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one insights document for the whole table, each niche and each run day; returns them read back."""
    out = out or job_dir(spark, "group_insights")
    rows = group_rows(metric_rows(spark, root)).checkpoint()
    docs = RunSections(rows, stop_words(spark, root)).insights()
    named = docs.select(F.substring_index("niche", ":", 1).alias("group_by"), F.regexp_replace("niche", "^[a-z]+:", "").alias("group_value"),
                        *[c for c in docs.columns if c not in RUN_KEY])
    named.write.mode("overwrite").option("timestampFormat", TIMESTAMP_FORMAT).json(out)
    return spark.read.schema(named.schema).option("timestampFormat", TIMESTAMP_FORMAT).json(out)


def headline_figures(loads: DataFrame) -> DataFrame:
    """Videos, mean views, mean engagement and most-viewed video of each run."""
    return agg.run_profile(_metric_rows(loads)).select(
        *RUN_KEY, F.col("total_videos").alias("videos"), "avg_views", F.col("avg_engagement_rate").alias("avg_engagement"),
        F.col("top_video.video_id").alias("top_video_id"))


def refresh_late_reports(spark: SparkSession, root: str, out: str | None = None, hours: int = 24) -> DataFrame:
    """Publish each run's headline figures from the rows loaded in time, then rewrite only the runs with late rows.

    Returns the first and the current figures of every run.
    """
    out = out or job_dir(spark, "headline_figures")
    loads = snapshots(spark, root)
    late = F.unix_micros("loaded_at") > F.unix_micros("run_at") + hours * 3_600_000_000
    first = headline_figures(loads.where(~late))
    write_runs(first, out)
    figures = [c for c in first.columns if c not in RUN_KEY]
    before = read_runs(spark, out, first.schema).select(*RUN_KEY, *[F.col(c).alias(f"first_{c}") for c in figures]).checkpoint()
    late_runs = loads.where(late).select(*RUN_KEY).distinct().checkpoint()
    write_runs(headline_figures(loads.join(late_runs, RUN_KEY, "left_semi")), out)
    now = read_runs(spark, out, first.schema).join(before, RUN_KEY, "left") \
        .join(late_runs.withColumn("refreshed", F.lit(True)), RUN_KEY, "left")
    return now.select(*RUN_KEY, F.coalesce("refreshed", F.lit(False)).alias("refreshed"), *[f"first_{c}" for c in figures], *figures)
