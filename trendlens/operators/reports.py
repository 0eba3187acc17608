"""Report-ready tables: display labels, chart series, slide tables, briefings, news items.

All per-run lists here are short (at most 20 entries), so ordered
``collect_list`` per run is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import compact_count, shortest_decimal, with_commas
from trendlens.functions.text import (LINE_BREAK, WHITE_SPACE, age_label, cut_with_ellipsis, empty_if_null,
                                      shorten_trimmed, strip_space, watch_url)
from trendlens.schemas import RUN_KEY


def video_cards(rows: DataFrame, url_prefix: str | None = None) -> DataFrame:
    url = watch_url(F.col("video_id")) if url_prefix is None else watch_url(F.col("video_id"), url_prefix)
    return rows.select(*RUN_KEY, "video_id", url.alias("watch_url"),
                       shorten_trimmed(F.col("title"), 45).alias("short_title"),
                       compact_count(F.col("view_count")).alias("compact_views"),
                       age_label(F.col("days_since_published")).alias("age_label"),
                       F.concat(shortest_decimal(F.col("engagement_rate")), F.lit("% engagement")).alias("rate_text"))


def _series(df: DataFrame, name: str, label, value, order: str = "pos") -> DataFrame:
    return df.select(*RUN_KEY, F.lit(name).alias("series"), F.col(order).alias("_o"),
                     label.alias("label"), value.cast("double").alias("value"))


def chart_series(top_views: DataFrame, top_engagement: DataFrame, keywords: DataFrame,
                 leaderboard: DataFrame, uploads: DataFrame) -> DataFrame:
    """Five labelled series per run: top views, top engagement, 15 keywords, channels, weeks."""
    from pyspark.sql import Window
    parts = [
        _series(top_views, "top_views", shorten_trimmed(F.col("title"), 45), F.col("view_count")),
        _series(top_engagement, "top_engagement", shorten_trimmed(F.col("title"), 45), F.col("engagement_rate")),
        _series(keywords.where(F.col("pos") <= 15), "keywords", F.col("word"), F.col("count")),
        _series(leaderboard, "channels", shorten_trimmed(F.col("channel_title"), 30), F.col("total_views")),
        _series(uploads, "upload_trend", F.col("label"), F.col("upload_count"), order="week_bucket"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy(*RUN_KEY, "series").orderBy("_o")
    return out.select(*RUN_KEY, "series", F.row_number().over(w).cast("int").alias("pos"), "label", "value")


def leaderboard_tables(top_views: DataFrame, top_engagement: DataFrame, leaderboard: DataFrame,
                       rows_per_table: int = 8) -> DataFrame:
    k = rows_per_table
    views = top_views.where(F.col("pos") <= k).select(
        *RUN_KEY, F.lit("views").alias("table_name"), "pos",
        cut_with_ellipsis(F.col("title"), 40).alias("label"), compact_count(F.col("view_count")).alias("value"))
    eng = top_engagement.where(F.col("pos") <= k).select(
        *RUN_KEY, F.lit("engagement").alias("table_name"), "pos",
        cut_with_ellipsis(F.col("title"), 40).alias("label"),
        F.concat(shortest_decimal(F.col("engagement_rate")), F.lit("%")).alias("value"))
    ch = leaderboard.where(F.col("pos") <= k).select(
        *RUN_KEY, F.lit("channels").alias("table_name"), "pos",
        cut_with_ellipsis(F.col("channel_title"), 35).alias("label"),
        compact_count(F.col("total_views")).alias("value"))
    return views.unionByName(eng).unionByName(ch)


def executive_summary(summary: DataFrame, recency: DataFrame, top_views: DataFrame) -> DataFrame:
    top = top_views.where(F.col("pos") == 1).select(*RUN_KEY, "title", "channel_title", "view_count")
    j = summary.join(recency, RUN_KEY, "left").join(top, RUN_KEY, "left")
    freshness = F.concat(F.lit("Last 7 days: "), empty_if_null(F.col("last_7_days")),
                         F.lit(" videos  ·  Last 30 days: "), empty_if_null(F.col("last_30_days")),
                         F.lit(" videos  ·  Last 90 days: "), empty_if_null(F.col("last_90_days")),
                         F.lit(" videos"))
    return j.select(
        *RUN_KEY,
        with_commas(F.col("total_videos")).alias("videos_analyzed"),
        with_commas(F.col("total_unique_channels")).alias("unique_channels"),
        compact_count(F.col("avg_views")).alias("avg_views"),
        F.concat(shortest_decimal(F.col("avg_engagement_rate")), F.lit("%")).alias("avg_engagement"),
        empty_if_null(cut_with_ellipsis(F.col("title"), 80)).alias("top_title"),
        F.concat(empty_if_null(F.col("channel_title")), F.lit("  ·  "),
                 empty_if_null(compact_count(F.col("view_count"))), F.lit(" views")).alias("top_line"),
        freshness.alias("freshness"))


def _ordered_join(df: DataFrame, text, sep: str, by=RUN_KEY, order: str = "pos") -> DataFrame:
    """Per run, ``text`` of its rows in ``order`` joined by ``sep`` (rows are few per run)."""
    agg = df.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), text.alias("t")))).alias("_l"))
    return agg.select(*by, F.array_join(F.transform("_l", lambda x: x["t"]), sep).alias("text"))


def briefing_lines(top_views: DataFrame, top_engagement: DataFrame, keywords: DataFrame,
                   leaderboard: DataFrame, recommendations: DataFrame, url_prefix: str | None = None) -> DataFrame:
    url = watch_url(F.col("video_id")) if url_prefix is None else watch_url(F.col("video_id"), url_prefix)
    e = empty_if_null
    pos = F.col("pos").cast("string")
    trending = top_views.where(F.col("pos") <= 5).select(
        *RUN_KEY, F.lit("trending").alias("section"), "pos",
        F.concat(pos, F.lit(". "), e(F.col("title")), F.lit("\n   "), e(F.col("channel_title")), F.lit(" · "),
                 compact_count(F.col("view_count")), F.lit(" views · "),
                 F.col("days_since_published").cast("bigint").cast("string"), F.lit("d ago\n   "), url).alias("text"))
    engaging = top_engagement.where(F.col("pos") <= 5).select(
        *RUN_KEY, F.lit("engaging").alias("section"), "pos",
        F.concat(pos, F.lit(". "), e(F.col("title")), F.lit("\n   "), shortest_decimal(F.col("engagement_rate")),
                 F.lit("% engagement · "), compact_count(F.col("view_count")), F.lit(" views\n   "), url).alias("text"))
    kw = _ordered_join(keywords.where(F.col("pos") <= 10), F.col("word"), "  ·  ").select(
        *RUN_KEY, F.lit("keywords").alias("section"), F.lit(1).alias("pos"), "text")
    channels = leaderboard.where(F.col("pos") <= 5).select(
        *RUN_KEY, F.lit("channels").alias("section"), "pos",
        F.concat(pos, F.lit(". "), e(F.col("channel_title")), F.lit(" — "), compact_count(F.col("total_views")),
                 F.lit(" views")).alias("text"))
    recs = recommendations.select(*RUN_KEY, F.lit("recommendations").alias("section"), "pos",
                                  F.concat(pos, F.lit(". "), e(F.col("message"))).alias("text"))
    out = trending.unionByName(engaging).unionByName(kw).unionByName(channels).unionByName(recs)
    return out.select(*RUN_KEY, "section", F.col("pos").cast("int"), "text")


def trend_digest(top_views: DataFrame, top_engagement: DataFrame, keywords: DataFrame, runs: DataFrame) -> DataFrame:
    """One text per run: top videos, most engaging videos and top keywords, as briefing input."""
    e = empty_if_null
    v = _ordered_join(top_views, F.concat(F.lit('- "'), e(F.col("title")), F.lit('" by '), e(F.col("channel_title")),
                                          F.lit(" ("), with_commas(F.col("view_count")), F.lit(" views)")), "\n")
    g = _ordered_join(top_engagement, F.concat(F.lit('- "'), e(F.col("title")), F.lit('" by '),
                                               e(F.col("channel_title")), F.lit(" ("),
                                               shortest_decimal(F.col("engagement_rate")), F.lit("% engagement)")), "\n")
    k = _ordered_join(keywords.where(F.col("pos") <= 10), F.col("word"), ", ")
    j = runs.select(*RUN_KEY).distinct() \
        .join(v.withColumnRenamed("text", "_v"), RUN_KEY, "left") \
        .join(g.withColumnRenamed("text", "_g"), RUN_KEY, "left") \
        .join(k.withColumnRenamed("text", "_k"), RUN_KEY, "left")
    digest = F.concat(F.lit("TOP VIDEOS BY VIEWS:\n"), e(F.col("_v")), F.lit("\n\nMOST ENGAGING VIDEOS:\n"), e(F.col("_g")),
                      F.lit("\n\nTRENDING KEYWORDS IN TITLES: "), e(F.col("_k")))
    return j.select(*RUN_KEY, digest.alias("digest"))


def news_items(summaries: DataFrame) -> DataFrame:
    """Split briefings into items: bullet lines if any, else every non-blank line;
    a leading **bold** span is the headline, otherwise the first sentence is."""
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), LINE_BREAK, -1)
    bullets = F.transform(F.filter(lines, lambda l: strip_space(l).startswith("•")),
                          lambda l: strip_space(F.regexp_replace(l, "^•+", "")))
    plain = F.transform(F.filter(lines, lambda l: strip_space(l) != ""), lambda l: strip_space(l))
    items = F.when(F.size(bullets) > 0, bullets).otherwise(plain)
    x = summaries.select("report_id", "niche", "report_date", F.posexplode(items).alias("_p", "item"))
    ws = WHITE_SPACE
    bold = rf"(?s)^\*\*(.+?)\*\*{ws}*[-—]?{ws}*(.*)$"
    sentence = rf"(?s)^(.*?\.){ws}+(.*)$"
    is_bold = F.col("item").rlike(bold)
    has_sentence = F.col("item").rlike(sentence)
    headline = (F.when(is_bold, strip_space(F.regexp_extract("item", bold, 1)))
                .when(has_sentence, F.regexp_extract("item", sentence, 1)).otherwise(F.col("item")))
    body = (F.when(is_bold, strip_space(F.regexp_extract("item", bold, 2)))
            .when(has_sentence, F.regexp_extract("item", sentence, 2)).otherwise(F.lit("")))
    return x.select("report_id", "niche", "report_date", (F.col("_p") + 1).cast("int").alias("pos"),
                    headline.alias("headline"), body.alias("body"))


def _nested(df: DataFrame, fields: list[str], name: str, order: str = "pos") -> DataFrame:
    agg = df.groupBy(*RUN_KEY).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), F.struct(*fields).alias("_v")))).alias("_l"))
    return agg.select(*RUN_KEY, F.transform("_l", lambda x: x["_v"]).alias(name))


def insights(summary: DataFrame, recency: DataFrame, top_views: DataFrame, top_engagement: DataFrame,
             keywords: DataFrame, leaderboard: DataFrame, uploads: DataFrame, recommendations: DataFrame) -> DataFrame:
    """One insights document row per run; empty sections are empty arrays."""
    from trendlens.operators.aggregates import TOP_ENGAGEMENT_COLUMNS, TOP_VIEW_COLUMNS
    sections = {
        "top_videos_by_views": _nested(top_views, TOP_VIEW_COLUMNS, "top_videos_by_views"),
        "top_videos_by_engagement": _nested(top_engagement, TOP_ENGAGEMENT_COLUMNS, "top_videos_by_engagement"),
        "trending_keywords": _nested(keywords, ["word", "count"], "trending_keywords"),
        "channel_leaderboard": _nested(leaderboard, ["channel_title", "total_views", "video_count", "avg_engagement",
                                                     "subscriber_count"], "channel_leaderboard"),
        "upload_trend": _nested(uploads, ["label", "upload_count"], "upload_trend", order="week_bucket"),
    }
    recs = recommendations.groupBy(*RUN_KEY).agg(
        F.sort_array(F.collect_list(F.struct("pos", "message"))).alias("_l")) \
        .select(*RUN_KEY, F.transform("_l", lambda x: x["message"]).alias("content_recommendations"))
    base = summary.select(
        *RUN_KEY, F.current_timestamp().alias("generated_at"), "total_videos",
        F.struct("avg_views", "median_views", "avg_engagement_rate", "max_views",
                 "total_unique_channels").alias("summary_stats"))
    rec = recency.select(*RUN_KEY, F.struct("last_7_days", "last_30_days", "last_90_days").alias("recency_segments"))
    j = base.join(rec, RUN_KEY, "left")
    for name, df in sections.items():
        j = j.join(df, RUN_KEY, "left")
    j = j.join(recs, RUN_KEY, "left")
    schema = dict((f.name, f.dataType) for f in j.schema.fields)
    fill = lambda n: F.coalesce(F.col(n), F.array().cast(schema[n])).alias(n)
    return j.select(*RUN_KEY, "generated_at", "total_videos", "recency_segments", "summary_stats",
                    *[fill(n) for n in list(sections) + ["content_recommendations"]])
