"""Collection jobs over the stored search, video and channel payloads of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import collect, phrases, refetch
from trendlens.operators.current import current_snapshots
from trendlens.schemas import RAW_COLUMNS, RAW_VIDEOS, RUN_KEY
from trendlens.session import job_dir, shared_root
from trendlens.sources import payloads
from trendlens.sources.store import read_runs, write_runs
from trendlens.sources.tables import read_table


def _hits(spark, root):
    return payloads.search_hits(read_table(spark, root, "search_responses"))


def _details(spark, root):
    return payloads.video_details(read_table(spark, root, "video_responses"))


def _channels(spark, root):
    return payloads.channel_stats(read_table(spark, root, "channel_responses"))


def flatten_search_hits(spark: SparkSession, root: str) -> DataFrame:
    return _hits(spark, root)


def flatten_video_details(spark: SparkSession, root: str) -> DataFrame:
    return _details(spark, root)


def flatten_channel_stats(spark: SparkSession, root: str) -> DataFrame:
    return _channels(spark, root)


def dedupe_first_keyword(spark: SparkSession, root: str) -> DataFrame:
    return collect.first_keyword(_hits(spark, root))


def top_hits_per_keyword(spark: SparkSession, root: str) -> DataFrame:
    return collect.top_hits_per_keyword(_hits(spark, root))


def distinct_channels(spark: SparkSession, root: str) -> DataFrame:
    return collect.detail_channels(_details(spark, root))


def keyword_overlap(spark: SparkSession, root: str) -> DataFrame:
    return collect.keyword_overlap(_hits(spark, root))


def raw_videos(spark: SparkSession, root: str) -> DataFrame:
    """The raw per-run video table built from the payloads (not written)."""
    return collect.raw_videos(_hits(spark, root), _details(spark, root), _channels(spark, root))


def write_raw_videos(raw: DataFrame, path: str) -> None:
    """Write the raw table per run, each run's rows by views descending, video_id ascending."""
    write_runs(raw, path, sort=[F.col("view_count").desc(), F.col("video_id").asc()])


def read_raw_videos(spark: SparkSession, path: str) -> DataFrame:
    return read_runs(spark, path, RAW_VIDEOS).select(*RAW_COLUMNS, "niche", "run_at")


def collect_raw_videos(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Collect the raw table from the payloads, write it per run and read it back."""
    out = out or job_dir(spark, "raw_videos")
    write_raw_videos(raw_videos(spark, root), out)
    return read_raw_videos(spark, out)


def collect_run_stats(spark: SparkSession, root: str) -> DataFrame:
    searches = payloads.unique_searches(read_table(spark, root, "search_responses"))
    return collect.run_stats(searches, _hits(spark, root), _details(spark, root), _channels(spark, root))


def quarantine_bad_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the rejected payload rows to a quarantine table and read it back."""
    out = out or job_dir(spark, "quarantine")
    rejected = payloads.rejected_payloads(read_table(spark, root, "search_responses"),
                                          read_table(spark, root, "video_responses"),
                                          read_table(spark, root, "channel_responses"))
    rejected.write.mode("overwrite").partitionBy("source").parquet(out)
    return spark.read.schema(rejected.schema).parquet(out).select("source", "row_key", "niche", "run_at", "reason")


def _current(spark, root):
    return current_snapshots(read_table(spark, root, "video_snapshots"))


def keyword_search(spark: SparkSession, root: str) -> DataFrame:
    return collect.keyword_search(_current(spark, root), read_table(spark, root, "search_terms"))


def keyword_search_recall(spark: SparkSession, root: str) -> DataFrame:
    return collect.search_recall(_hits(spark, root), _current(spark, root), read_table(spark, root, "search_terms"))


def published_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return collect.published_within(_current(spark, root))


def age_days(spark: SparkSession, root: str) -> DataFrame:
    return collect.run_ages(_current(spark, root))


def search_phrase_order(spark: SparkSession, root: str) -> DataFrame:
    """Each niche's search phrases by the videos they add, over all runs: the last ones are the first to drop."""
    shared_root(spark)
    return phrases.order_by_new_videos(read_table(spark, root, "search_responses"), _hits(spark, root))


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Requests for what stored runs lack (searches, video details, channel counts), by day within the daily quota."""
    shared_root(spark)
    searches = read_table(spark, root, "search_responses")
    runs = searches.select(*RUN_KEY).distinct()
    answered = payloads.accepted_searches(searches).select(*RUN_KEY, "keyword_pos", "keyword").distinct()
    details = _details(spark, root).select(*RUN_KEY, "video_id", "channel_id").checkpoint()
    videos = _hits(spark, root).select(*RUN_KEY, "video_id").distinct().join(details, RUN_KEY + ["video_id"], "left_anti")
    channels = collect.detail_channels(details).join(_channels(spark, root), RUN_KEY + ["channel_id"], "left_anti")
    ids = videos.select(*RUN_KEY, F.lit("videos").alias("kind"), F.col("video_id").alias("id")).unionByName(
        channels.select(*RUN_KEY, F.lit("channels").alias("kind"), F.col("channel_id").alias("id")))
    lookups = refetch.missing_lookups(ids.join(runs, RUN_KEY, "left_semi"))
    return refetch.spread_over_days(refetch.missing_searches(runs, read_table(spark, root, "search_terms"), answered).unionByName(lookups))
