"""Watching collection as it runs: found videos whose details come too late or never.

One query reads search pages and video lookups together and appends, batch by batch, when each video
was found and when its details were fetched.  Readers take the earliest of both, so rows may arrive in any
order, late or repeatedly: a late lookup still takes a video off the list.  Nothing is kept in
the stream's own state, and a batch replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.schemas import SEARCH_BODY, SEARCH_RESPONSES, VIDEO_BODY, VIDEO_KEY, VIDEO_RESPONSES
from trendlens.sources.payloads import complete_object
from trendlens.streaming.jobs import _run_until_caught_up, file_stream

DUE = "INTERVAL 1 HOUR"


def sightings(searches: DataFrame, lookups: DataFrame) -> DataFrame:
    """niche, run_at, video_ids, fetched_at and whether a row holds details; a row that tells of no
    video still tells how far collection has come."""
    accepted = complete_object(F.col("body"))
    found = F.when((F.col("http_status") == 200) & accepted, F.from_json("body", SEARCH_BODY)["items"]["id"]["videoId"])
    detailed = F.when(accepted, F.from_json("body", VIDEO_BODY)["items"]["id"])
    row = lambda df, videos, details: df.select("niche", "run_at", "fetched_at", videos.alias("video_ids"), F.lit(details).alias("details"))
    return row(searches, found, False).unionByName(row(lookups, detailed, True))


def watch_details_stream(spark: SparkSession, searches: str, lookups: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Add what arrived in either source to ``table``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        each = batch.select("niche", "run_at", F.explode_outer("video_ids").alias("video_id"), "fetched_at", "details")
        times = each.groupBy(*VIDEO_KEY).agg(F.min(F.when(~F.col("details"), F.col("fetched_at"))).alias("found_at"),
                                             F.min(F.when(F.col("details"), F.col("fetched_at"))).alias("details_at"),
                                             F.max("fetched_at").alias("latest"))
        times.write.mode("append").parquet(table)

    both = sightings(file_stream(spark, searches, SEARCH_RESPONSES, max_files), file_stream(spark, lookups, VIDEO_RESPONSES, max_files))
    _run_until_caught_up(both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def read_overdue(spark: SparkSession, table: str) -> DataFrame:
    """Found videos whose details were fetched more than an hour later, or are missing though collection
    has come further than that."""
    rows = spark.read.parquet(table)
    latest = rows.agg(F.max("latest")).first()[0]
    times = rows.where("video_id is not null").groupBy(*VIDEO_KEY).agg(F.min("found_at").alias("found_at"), F.min("details_at").alias("details_at"))
    return times.where(F.coalesce("details_at", F.lit(latest)) > F.col("found_at") + F.expr(DUE))
