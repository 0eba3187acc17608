"""Jobs that store report tables and read them back: raw and analyzed CSV, insights JSON,
the scan guard, the newest snapshot partition and the current raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions.time import utc_date
from trendlens.operators import metrics
from trendlens.operators.current import current_snapshots
from trendlens.plans.reports import RunSections
from trendlens.schemas import ANALYZED, RAW_COLUMNS, RUN_KEY, SNAPSHOT, VIDEO_KEY
from trendlens.session import job_dir
from trendlens.sources import versions
from trendlens.sources.files import (read_report_csv, read_run_csv, read_run_json, run_at_from_id, write_run_csv,
                                     write_run_json)
from trendlens.sources.store import append_latest, list_folders, path_exists, read_latest, read_runs, with_run_id, write_runs
from trendlens.sources.tables import read_table, require_rows, table_path

RAW_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

INSIGHTS_FIELDS = ["niche", "run_at", "generated_at", "total_videos", "recency_segments", "summary_stats",
                   "top_videos_by_views", "top_videos_by_engagement", "trending_keywords", "channel_leaderboard",
                   "upload_trend", "content_recommendations"]


def scan_raw_videos(spark: SparkSession, root: str) -> DataFrame:
    """Every stored raw row with the declared schema; fails when missing or empty."""
    path = table_path(root, "video_snapshots")
    if not path_exists(spark, path):
        raise FileNotFoundError(f"raw video table not found: {path}")
    return require_rows(read_table(spark, root, "video_snapshots"), "raw video table")


def raw_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each run's current raw rows as headed CSV (one folder per run) and read them back."""
    out = out or job_dir(spark, "raw_csv")
    cur = current_snapshots(read_table(spark, root, "video_snapshots")).select(*RAW_COLUMNS, "niche", "run_at")
    write_run_csv(with_run_id(cur).drop("run_at"), out)
    back = read_run_csv(spark, out, RAW_TEXT)
    return back.select(*RAW_COLUMNS, "niche", run_at_from_id().alias("run_at"))


def analyze_videos(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Analyze every run (fails on a missing or empty input), write the analyzed table per run,
    and read it back."""
    out = out or job_dir(spark, "analyzed")
    snaps = scan_raw_videos(spark, root)
    write_runs(metrics.analyzed_rows(snaps), out)
    return read_runs(spark, out).select(*[f.name for f in ANALYZED.fields])


def analyze_report_file(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Analyze an ordinary report CSV file as one whole table, with ranks over all its rows, write the
    analyzed table and read it back.  Fails when the file is missing or has no rows."""
    out = out or job_dir(spark, "analyzed_file")
    rows = require_rows(read_report_csv(spark, path), f"report file {path}")
    analyzed = metrics.add_ranks(metrics.add_engagement(metrics.coerce_counts(rows)), by=[])
    analyzed.write.parquet(out)
    return spark.read.schema(analyzed.schema).parquet(out)


def analyzed_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the analyzed table per run as headed CSV (no index column) and read it back."""
    out = out or job_dir(spark, "analyzed_csv")
    write_run_csv(metrics.analyzed_rows(read_table(spark, root, "video_snapshots")), out)
    return read_run_csv(spark, out, ANALYZED).select(*[f.name for f in ANALYZED.fields])


def build_insights(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write one insights document per run; returns the documents read back."""
    out = out or job_dir(spark, "insights")
    docs = RunSections.of(spark, root).insights()
    write_run_json(docs, out)
    return read_run_json(spark, out, docs.schema).select(*INSIGHTS_FIELDS)


def insights_json_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    docs = build_insights(spark, root, out)
    return docs.select("niche", "run_at", "total_videos", "recency_segments", "summary_stats",
                       "trending_keywords", "upload_trend", "content_recommendations")


def store_snapshots_by_date(snapshots: DataFrame, path: str) -> None:
    """Store raw rows partitioned by niche and UTC report date (YYYYMMDD)."""
    dated = snapshots.withColumn("report_date", F.date_format(utc_date(F.col("run_at")), "yyyyMMdd"))
    dated.repartitionByRange("niche", "report_date", "video_id").write.mode("overwrite") \
         .option("partitionOverwriteMode", "dynamic").partitionBy("niche", "report_date").parquet(path)


def newest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Each niche's newest run, reading only its newest date folder.

    Folder names alone tell the newest dates, so no file of any other date is opened.
    """
    newest: dict[str, str] = {}
    for folder in list_folders(spark, f"{path}/niche=*/report_date=*"):
        niche = folder.rsplit("/", 1)[0]
        newest[niche] = max(newest.get(niche, folder), folder)
    schema = T.StructType(SNAPSHOT.fields + [T.StructField("report_date", T.StringType())])
    if not newest:
        return spark.createDataFrame([], "niche string, run_at timestamp, report_date string, video_count bigint")
    part = spark.read.schema(schema).option("basePath", path).parquet(*newest.values())
    last = part.groupBy("niche").agg(F.max("run_at").alias("run_at"))
    rows = part.join(last, ["niche", "run_at"], "left_semi")
    return rows.groupBy("niche", "run_at").agg(
        F.first("report_date").alias("report_date"), F.count_distinct("video_id").alias("video_count"))


def latest_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or job_dir(spark, "snapshots_by_date")
    store_snapshots_by_date(read_table(spark, root, "video_snapshots"), store)
    return newest_snapshot(spark, store)


LOAD_ORDER = ["loaded_at"] + [c for c in RAW_COLUMNS if c != "video_id"]


def merge_raw_loads(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Add the raw loads to the current raw table and return it; repeating that changes nothing."""
    table = table or job_dir(spark, "current_raw")
    loads = read_table(spark, root, "video_snapshots")
    append_latest(loads, table, VIDEO_KEY, LOAD_ORDER)
    return read_current_raw(spark, table)


def read_current_raw(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(read_runs(spark, table, SNAPSHOT), VIDEO_KEY, LOAD_ORDER).select(*SNAPSHOT.fieldNames())


def compact_current_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write a clean version of the tables that only grow, and count each run's rows before and after."""
    store = store or job_dir(spark, "table_versions")
    before = versions.rows_per_run(spark, versions.current_folder(spark, root, store), "stored_rows")
    after = versions.rows_per_run(spark, versions.compact(spark, root, store), "kept_rows")
    return before.join(after, ["table_name", *RUN_KEY])
