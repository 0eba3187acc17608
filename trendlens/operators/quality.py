"""Data-quality reports over the raw snapshots: malformed cells and late loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.schemas import RUN_KEY

DIGITS = r"^[0-9]+\z"
ONE_DECIMAL = r"^[0-9]+(\.[0-9])?\z"
ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def _fails_pattern(c: str, pattern: str):
    return F.coalesce(~F.col(c).rlike(pattern), F.lit(True))


CHECKS = [
    ("title", lambda: F.col("title").isNull()),
    ("channel_id", lambda: F.coalesce(F.col("channel_id") == "", F.lit(True))),
    ("channel_title", lambda: F.col("channel_title").isNull()),
    ("published_at", lambda: _fails_pattern("published_at", ISO_SECONDS)),
    ("days_since_published", lambda: _fails_pattern("days_since_published", ONE_DECIMAL)),
    ("view_count", lambda: _fails_pattern("view_count", DIGITS)),
    ("like_count", lambda: _fails_pattern("like_count", DIGITS)),
    ("comment_count", lambda: _fails_pattern("comment_count", DIGITS)),
    ("subscriber_count", lambda: _fails_pattern("subscriber_count", DIGITS)),
]


def invalid_cells(snapshots: DataFrame) -> DataFrame:
    """One row per (distinct row, failing column) with the cell as stored."""
    rows = snapshots.distinct()
    findings = F.array_compact(F.array(*[
        F.when(test(), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
        for name, test in CHECKS]))
    return rows.select("niche", "run_at", "video_id", "loaded_at", F.explode(findings).alias("_f")) \
               .select("niche", "run_at", "video_id", "loaded_at", "_f.column_name", "_f.value")


def late_arrivals(snapshots: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per run: rows, rows loaded more than a day after the run, greatest delay, videos."""
    rows = snapshots.distinct()
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("run_at")
    return rows.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > late_after_hours * 3600 * 1_000_000).alias("late_rows"),
        F.max(F.expr("(unix_micros(loaded_at) - unix_micros(run_at)) div 1000000")).alias("max_delay_seconds"),
        F.count_distinct("video_id").alias("videos"))
