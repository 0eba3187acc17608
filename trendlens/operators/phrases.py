"""Which search phrases add videos that the others don't find."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_by_new_videos(phrases: DataFrame, hits: DataFrame) -> DataFrame:
    """Place each niche's phrases in turn: next comes the one that finds most videos no placed phrase finds.

    ``phrases`` holds niche and keyword, ``hits`` also video_id; ties go by keyword.  Videos that the same phrases find are
    counted together first, so each turn, which serves all niches at once, reads a table whose size depends on the
    number of phrases and not of videos.
    """
    per_video = hits.groupBy("niche", "video_id").agg(F.sort_array(F.collect_set("keyword")).alias("found_by"))
    groups = per_video.groupBy("niche", "found_by").agg(F.count("*").alias("n")).checkpoint()
    each = lambda left: left.select("niche", "n", F.explode("found_by").alias("keyword")).groupBy("niche", "keyword").agg(F.sum("n").alias("videos"))
    placed, left = [], groups
    while not left.isEmpty():
        best = each(left).groupBy("niche").agg(F.min(F.struct((-F.col("videos")).alias("less"), "keyword")).alias("b")).select(
            "niche", "b.keyword", (-F.col("b.less")).alias("new_videos"), F.lit(len(placed)).alias("turn")).checkpoint()
        placed.append(best)
        left = left.join(best.select("niche", "keyword"), "niche").where(~F.array_contains("found_by", F.col("keyword"))).select(*groups.columns).checkpoint()
    turns = reduce(DataFrame.unionByName, placed) if placed else phrases.select("niche", "keyword", F.lit(0).cast("bigint").alias("new_videos"), F.lit(0).alias("turn")).limit(0)
    out = phrases.select("niche", "keyword").distinct().join(each(groups), ["niche", "keyword"], "left").join(turns, ["niche", "keyword"], "left")
    out = out.fillna(0, ["videos", "new_videos"])
    in_turn = Window.partitionBy("niche").orderBy(F.col("turn").asc_nulls_last(), "keyword")
    so_far, whole = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow), Window.partitionBy("niche")
    return out.select("niche", F.row_number().over(in_turn).alias("pos"), "keyword", "videos", "new_videos",
                      F.try_divide(F.sum("new_videos").over(so_far), F.sum("new_videos").over(whole)).alias("covered"))
