"""Invariants that hold on any input: orderings, sums across tables, layout independence."""

from pyspark.sql import functions as F

from trendlens.operators import aggregates as agg
from trendlens.operators import compare, metrics
from trendlens.plans import analysis, collection
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_recency_counts_nest_and_weeks_sum_to_ninety_days(spark):
    rows = analysis.metric_rows(spark, data_dir("odd"))
    rec = agg.recency_segments(rows)
    assert rec.where(~((F.col("last_7_days") <= F.col("last_30_days")) &
                       (F.col("last_30_days") <= F.col("last_90_days")))).count() == 0
    weeks = agg.upload_trend(rows).groupBy("niche", "run_at").agg(F.sum("upload_count").alias("w"))
    j = rec.join(weeks, ["niche", "run_at"], "left")
    assert j.where(F.coalesce(F.col("w"), F.lit(0)) != F.col("last_90_days")).count() == 0


def test_first_claims_sum_to_distinct_videos(spark):
    root = data_dir("odd")
    overlap = collection.keyword_overlap(spark, root).groupBy("niche", "run_at").agg(F.sum("first_claims").alias("c"))
    firsts = collection.dedupe_first_keyword(spark, root).groupBy("niche", "run_at").agg(F.count(F.lit(1)).alias("n"))
    assert overlap.join(firsts, ["niche", "run_at"], "full").where(F.col("c") != F.col("n")).count() == 0


def test_phrase_groups_sum_to_run_rows(spark):
    rows = analysis.metric_rows(spark, data_dir("odd"))
    by_kw = compare.engagement_by_search_keyword(rows).groupBy("niche", "run_at").agg(F.sum("video_count").alias("s"))
    totals = rows.groupBy("niche", "run_at").agg(F.count(F.lit(1)).alias("n"))
    assert by_kw.join(totals, ["niche", "run_at"]).where(F.col("s") != F.col("n")).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    snaps = analysis.snapshots(spark, data_dir("odd"))
    a = agg.channel_leaderboard(metrics.metric_rows(snaps))
    b = agg.channel_leaderboard(metrics.metric_rows(snaps.repartition(37, "title")))
    assert _rows(a) == _rows(b)
    stops = analysis.stop_words(spark, data_dir("odd"))
    ka = agg.trending_keywords(metrics.metric_rows(snaps), stops)
    kb = agg.trending_keywords(metrics.metric_rows(snaps.repartition(13)), stops)
    assert _rows(ka) == _rows(kb)


def test_grouped_run_equals_run_alone(spark):
    snaps = analysis.snapshots(spark, data_dir("sf0.01"))
    one = snaps.select("niche", "run_at").distinct().orderBy("niche", "run_at").first()
    only = snaps.where((F.col("niche") == one.niche) & (F.col("run_at") == one.run_at))
    pick = lambda df: df.where((F.col("niche") == one.niche) & (F.col("run_at") == one.run_at))
    assert _rows(pick(agg.summary_stats(metrics.metric_rows(snaps)))) == _rows(agg.summary_stats(metrics.metric_rows(only)))
    assert _rows(pick(metrics.analyzed_rows(snaps))) == _rows(metrics.analyzed_rows(only))
