"""Streaming jobs over a data folder: each reads its stored table as a stream until caught up
and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.session import job_dir
from trendlens.sources.tables import read_table
from trendlens.streaming import jobs, overdue


def _source(root: str, name: str) -> str:
    # A one-file glob: the stream source needs a folder or a pattern.
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def stream_raw_videos_upsert(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or job_dir(spark, "stream_raw_upsert")
    jobs.upsert_raw_stream(spark, _source(root, "video_snapshots"), f"{work}/current", f"{work}/checkpoint")
    return jobs.read_current(spark, f"{work}/current")


def stream_video_details_upsert(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or job_dir(spark, "stream_details_upsert")
    jobs.upsert_details_stream(spark, _source(root, "video_responses"), f"{work}/details", f"{work}/checkpoint")
    return jobs.read_details(spark, f"{work}/details")


def stream_search_hits(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or job_dir(spark, "stream_search_hits")
    jobs.append_hits_stream(spark, _source(root, "search_responses"), f"{work}/hits", f"{work}/checkpoint")
    return jobs.read_hits(spark, f"{work}/hits")


def stream_channel_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or job_dir(spark, "stream_channel_totals")
    jobs.running_totals_stream(spark, _source(root, "video_snapshots"), f"{work}/current", f"{work}/totals",
                               f"{work}/checkpoint", jobs.channel_totals)
    return jobs.read_totals(spark, f"{work}/totals",
                            ["niche", "run_at", "channel_title", "total_views", "video_count"])


def stream_keyword_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or job_dir(spark, "stream_keyword_counts")
    stops = read_table(spark, root, "stop_words")
    jobs.running_totals_stream(spark, _source(root, "video_snapshots"), f"{work}/current", f"{work}/totals",
                               f"{work}/checkpoint", lambda cur: jobs.keyword_counts(cur, stops))
    return jobs.read_totals(spark, f"{work}/totals", ["niche", "run_at", "word", "count"])


def hit_details_overdue(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Found videos whose details came more than an hour after them, or not at all."""
    work = work or job_dir(spark, "hit_details_overdue")
    overdue.watch_details_stream(spark, _source(root, "search_responses"), _source(root, "video_responses"), f"{work}/times", f"{work}/checkpoint")
    return overdue.read_overdue(spark, f"{work}/times")
