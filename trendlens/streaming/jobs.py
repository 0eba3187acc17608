"""Streaming jobs: upserts of current rows, search hits counted once, running totals.

Every job reads its source as a file stream and checkpoints its progress, so
a stopped job restarted on the same checkpoint resumes after the last
committed batch.  Upserts append each batch's rows, and readers take, per key, the
greatest row (by load time or fetch order); a batch replayed after a failure, a
repeated row or a late row all give the same table.  Derived totals are recomputed from the current table for just the
runs a batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import aggregates as agg
from trendlens.operators.metrics import coerce_counts
from trendlens.schemas import RAW_COLUMNS, SEARCH_RESPONSES, SNAPSHOT, VIDEO_KEY, VIDEO_RESPONSES
from trendlens.sources import payloads
from trendlens.sources.store import append_latest, path_exists, read_latest, read_runs, touched_runs, write_runs

SNAPSHOT_ORDER = ["loaded_at"] + [c for c in RAW_COLUMNS if c != "video_id"]


def file_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A parquet file stream over ``source`` (a folder or a glob) in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run_until_caught_up(stream_writer) -> None:
    """Process everything available now, then stop (a restart continues from the checkpoint)."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()


def upsert_raw_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files: int | None = None, after_batch=None) -> None:
    """Keep ``table`` holding one current row per (niche, run_at, video_id)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        append_latest(batch, table, VIDEO_KEY, SNAPSHOT_ORDER)
        if after_batch is not None:
            after_batch(batch)

    stream = file_stream(spark, source, SNAPSHOT, max_files)
    _run_until_caught_up(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(read_runs(spark, table, SNAPSHOT), VIDEO_KEY, SNAPSHOT_ORDER).select(*SNAPSHOT.fieldNames())


def upsert_details_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files: int | None = None) -> None:
    """Keep ``table`` holding the latest-fetched detail item per (niche, run_at, video_id)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        append_latest(payloads.video_detail_candidates(batch), table, payloads.DETAIL_KEY, payloads.DETAIL_ORDER)

    stream = file_stream(spark, source, VIDEO_RESPONSES, max_files)
    _run_until_caught_up(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def read_details(spark: SparkSession, table: str) -> DataFrame:
    latest = read_latest(read_runs(spark, table), payloads.DETAIL_KEY, payloads.DETAIL_ORDER)
    return latest.select("niche", "run_at", "video_id", "fetch_seq", "title", "channel_id", "channel_title",
                         "published_at", "thumbnail_url", "view_count", "like_count", "comment_count")


def append_hits_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    """Append the hits of accepted search pages to ``out``.

    Nothing is remembered between batches, however long the stream runs: a page delivered
    again adds equal rows, which ``read_hits`` counts once.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        payloads.search_hits(batch).write.mode("append").parquet(out)

    stream = file_stream(spark, source, SEARCH_RESPONSES, max_files)
    _run_until_caught_up(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def read_hits(spark: SparkSession, out: str) -> DataFrame:
    """Every stored hit once."""
    return spark.read.parquet(out).dropDuplicates(["response_id", "hit_pos"])


def _touched_current(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    return read_latest(touched_runs(spark, table, batch, SNAPSHOT), VIDEO_KEY, SNAPSHOT_ORDER).select(*SNAPSHOT.fieldNames())


def channel_totals(current: DataFrame) -> DataFrame:
    """Coerced view totals and row counts per run and exact channel title."""
    rows = coerce_counts(current)
    return rows.where(agg.named_channel()).groupBy("niche", "run_at", "channel_title").agg(
        F.sum("view_count").alias("total_views"), F.count(F.lit(1)).alias("video_count"))


def keyword_counts(current: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Title word counts per run over current rows."""
    rows = current.select("niche", "run_at", "video_id", "title", F.lit(0).alias("view_count"))
    toks = agg.title_tokens(rows, stop_words)
    return toks.groupBy("niche", "run_at", "word").agg(F.count(F.lit(1)).alias("count"))


def running_totals_stream(spark: SparkSession, source: str, current_table: str, totals_table: str,
                          checkpoint: str, totals, max_files: int | None = None) -> None:
    """Upsert each batch into the current table, then recompute ``totals(current_rows)``
    for the runs the batch touched and replace those runs in ``totals_table``.

    A touched run without totals is stored as one row of nulls, which clears its
    old ones.  A stop while runs are replaced is made good when the batch is replayed.
    """
    def refresh(batch: DataFrame) -> None:
        fresh = totals(_touched_current(spark, current_table, batch))
        runs = batch.select("niche", "run_at").distinct()
        write_runs(runs.join(fresh, ["niche", "run_at"], "left").checkpoint(eager=True), totals_table)

    upsert_raw_stream(spark, source, current_table, checkpoint, max_files, after_batch=refresh)


def read_totals(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    if not path_exists(spark, table):
        raise FileNotFoundError(table)
    return read_runs(spark, table).select(*columns).dropna()
