"""Requests that fill the gaps of stored runs, spread over days within a daily quota."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.ranking import running_counts
from trendlens.schemas import RUN_KEY

SEARCH_UNITS, LOOKUP_UNITS = 100, 1
IDS_PER_LOOKUP = 50
DAILY_UNITS = 10_000


def missing_searches(runs: DataFrame, terms: DataFrame, answered: DataFrame) -> DataFrame:
    """One search request per configured phrase that a run has no accepted page for.

    ``answered`` holds niche, run_at, keyword_pos and keyword of accepted pages.
    """
    phrase = ["keyword_pos", "keyword"]
    wanted = runs.join(terms.select("niche", *phrase).distinct(), "niche").join(answered, RUN_KEY + phrase, "left_anti")
    return wanted.select(*RUN_KEY, F.lit("search").alias("kind"), F.col("keyword_pos").alias("pos"), "keyword",
                         F.array().cast("array<string>").alias("ids"), F.lit(SEARCH_UNITS).alias("units"))


def missing_lookups(ids: DataFrame) -> DataFrame:
    """Lookup requests for distinct ``ids`` (niche, run_at, kind, id): 50 ids each in id order, fewer in a run's last."""
    request = RUN_KEY + ["kind"]
    numbered = running_counts(ids.withColumn("_c", F.lit(1).cast("bigint")), request, "id", descending=False)
    pos = (F.floor(F.col("_before") / IDS_PER_LOOKUP) + 1).cast("int").alias("pos")
    return numbered.groupBy(*request, pos).agg(F.sort_array(F.collect_list("id")).alias("ids")).select(
        *request, "pos", F.lit("").alias("keyword"), "ids", F.lit(LOOKUP_UNITS).alias("units"))


def spread_over_days(requests: DataFrame) -> DataFrame:
    """Add ``day``, counted from 1: newer runs first, each day nearly full and none above the quota.

    A request's day follows from the units before it alone, so no task needs to know where the day before ended.  A
    day starts at most one search late and ends at most one late, hence the margin of one search below the quota.
    """
    requests = requests.checkpoint()
    place = F.struct((-F.unix_micros("run_at")).alias("age"), "niche", "kind", "pos", "keyword").alias("_place")
    before = running_counts(requests.select(place, F.col("units").cast("bigint").alias("_c")), [], "_place", descending=False)
    day = (F.floor(F.col("_before") / (DAILY_UNITS - SEARCH_UNITS)) + 1).cast("int").alias("day")
    return requests.select("*", place).join(before.select("_place", day), "_place").drop("_place")
