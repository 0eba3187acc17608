"""Forecast of a video's views at its next appearance in a niche's runs.

A video's views grow with a power of its age.  The exponent is learned once from all
earlier appearances; a video's own level is the mean of its last few counts, which evens
out the noise of a single one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.time import days_between, parse_iso_instant

HORIZON_DAYS = 30
RECENT = 5
# Ages below half a day count as half a day.
YOUNGEST = 0.5


def _log_age(run_at, published):
    return F.log(F.greatest(days_between(run_at, published), F.lit(YOUNGEST)))


def earlier_appearances(rows: DataFrame) -> DataFrame:
    """Each row that has an earlier run of the same niche and video, with what was known by then:
    ``prev_run_at``, ``prev_views``, the mean ``level`` (log views) of the last few counts above
    zero, and ``growth``, the log of how much older the video is than it was on average at those counts."""
    seen = rows.select("niche", "video_id", "run_at", "view_count", parse_iso_instant(F.col("published_at")).alias("published"))
    by_run = Window.partitionBy("niche", "video_id").orderBy("run_at")
    before, recent = by_run.rowsBetween(Window.unboundedPreceding, -1), by_run.rowsBetween(-RECENT, -1)
    usable = (F.col("view_count") > 0) & F.col("published").isNotNull()
    known = seen.select(
        "niche", "video_id", "run_at", "view_count",
        F.lag("run_at").over(by_run).alias("prev_run_at"),
        F.lag("view_count").over(by_run).alias("prev_views"),
        F.avg(F.when(usable, F.log1p("view_count"))).over(recent).alias("level"),
        F.avg(F.when(usable, _log_age(F.col("run_at"), F.col("published")))).over(recent).alias("_then"),
        F.last("published", ignorenulls=True).over(before).alias("_published"))
    return known.where("prev_run_at is not null").withColumn(
        "growth", _log_age(F.col("run_at"), F.col("_published")) - F.col("_then")).drop("_then", "_published")


def forecast_video_views(rows: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast ``view_count`` of every repeated appearance in the last ``horizon_days`` days.

    The exponent is learned only from runs before that time (least squares; without
    any, views are expected to stay).  A video without a usable earlier count keeps its last one.
    """
    known = earlier_appearances(rows).checkpoint()
    last = rows.agg(F.max("run_at").alias("last"))
    cut = last.select(F.timestamp_micros(F.unix_micros("last") - horizon_days * 86_400 * 1_000_000)).first()[0]
    gained = F.log1p("view_count") - F.col("level")
    past = known.where((F.col("run_at") <= F.lit(cut)) & (F.col("view_count") > 0))
    exponent = past.agg(F.try_divide(F.sum(gained * F.col("growth")), F.sum(F.col("growth") ** 2))).first()[0] or 0.0
    expected = F.expm1(F.col("level") + exponent * F.col("growth"))
    return known.where(F.col("run_at") > F.lit(cut)).select(
        "niche", "video_id", "run_at", "prev_run_at", "prev_views", "view_count",
        F.greatest(F.coalesce(expected, F.col("prev_views").cast("double")), F.lit(0.0)).alias("predicted_views"))
