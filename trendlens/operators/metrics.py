"""Coercion of raw cells, engagement metrics, ranks: the analyzed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import age_value, count_value, round_exact, round_half_even
from trendlens.functions.text import is_tutorial
from trendlens.operators.current import current_snapshots, latest_per_key
from trendlens.operators.ranking import ranks_desc
from trendlens.schemas import RAW_COLUMNS, RUN_KEY

COUNT_COLUMNS = ["view_count", "like_count", "comment_count", "subscriber_count"]


def coerce_counts(current: DataFrame) -> DataFrame:
    """Raw text cells as numbers: counts truncated (bad gives 0), age as is (bad gives 1.0)."""
    cols = []
    for c in RAW_COLUMNS + [c for c in RUN_KEY if c in current.columns]:
        if c in COUNT_COLUMNS:
            cols.append(count_value(F.col(c)).alias(c))
        elif c == "days_since_published":
            cols.append(age_value(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return current.select(*cols)


def engagement_rate(views, likes, comments):
    """(likes + comments) / views * 100 rounded to 2 decimals; 0.0 unless views > 0."""
    return F.when(views > 0, round_exact((likes + comments) / views.cast("double") * 100.0, 2)) \
            .otherwise(F.lit(0.0))


def views_per_day(views, age):
    """views / age rounded half to even; NULL when age is 0."""
    return F.when(age != 0, round_half_even(views / age))


def add_engagement(coerced: DataFrame) -> DataFrame:
    return (coerced
            .withColumn("engagement_rate", engagement_rate(F.col("view_count"), F.col("like_count"),
                                                           F.col("comment_count")))
            .withColumn("views_per_day", views_per_day(F.col("view_count"), F.col("days_since_published"))))


def add_ranks(df: DataFrame, by: list[str] = RUN_KEY) -> DataFrame:
    """rank_by_views, rank_by_engagement, rank_by_growth within each run.  ``df`` is worked out once and stored."""
    return ranks_desc(df.checkpoint(), by, {"view_count": "rank_by_views", "engagement_rate": "rank_by_engagement",
                                            "views_per_day": "rank_by_growth"})


def analyzed_rows(snapshots: DataFrame) -> DataFrame:
    """The analyzed rows of every run: current rows, coerced, with metrics and ranks."""
    return add_ranks(add_engagement(coerce_counts(current_snapshots(snapshots))))


def metric_rows(snapshots: DataFrame) -> DataFrame:
    """Analyzed rows without ranks (what most aggregates need; saves a sort)."""
    return add_engagement(coerce_counts(current_snapshots(snapshots)))


def newest_metric_rows(snapshots: DataFrame) -> DataFrame:
    """Each niche's videos as analyzed in the last run that holds them, one row per niche and video."""
    order = ["run_at", "loaded_at"] + [c for c in RAW_COLUMNS if c != "video_id"]
    return add_engagement(coerce_counts(latest_per_key(snapshots, ["niche", "video_id"], order)))


def tutorial_flags(current: DataFrame) -> DataFrame:
    return current.select("niche", "run_at", "video_id", is_tutorial(F.col("title")).alias("is_tutorial"))
