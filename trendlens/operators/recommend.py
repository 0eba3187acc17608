"""Rule-based content recommendations per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import fixed_decimals, shortest_decimal, with_commas
from trendlens.functions.text import empty_if_null
from trendlens.operators import aggregates as agg
from trendlens.schemas import RUN_KEY


def _rule(name: str, cond, message):
    return F.when(cond, F.struct(F.lit(name).alias("rule"), message.alias("message")))


def content_recommendations(rows: DataFrame, stop_words: DataFrame, by: list[str] = RUN_KEY,
                            keywords: DataFrame | None = None, profile: DataFrame | None = None) -> DataFrame:
    """One to five messages per run, in the order tutorial, keywords, top channel,
    recent, outlier; each only when its source has a row."""
    keywords = agg.trending_keywords(rows, stop_words, by=by) if keywords is None else keywords
    p = agg.run_profile(rows, by) if profile is None else profile
    base = p.select(*by, "fires", "lift", F.col("top_video.channel_title").alias("top_channel"),
                    F.col("top_video.view_count").alias("top_views"),
                    F.col("recent_avg_views").alias("recent_avg"))
    kw = agg.top_keyword_list(keywords, by=by)
    out = agg.engagement_outlier(rows, by, profile=p).select(*by, F.col("title").alias("out_title"),
                                                  F.col("engagement_rate").alias("out_rate"))
    j = base.join(kw, by, "left").join(out, by, "left")
    rules = F.array(
        _rule("tutorial", F.coalesce(F.col("fires"), F.lit(False)),
              F.concat(F.lit("Tutorial/how-to videos get "), fixed_decimals(F.col("lift"), 1),
                       F.lit("× higher engagement — prioritize step-by-step format"))),
        _rule("keywords", F.col("top_keywords").isNotNull(),
              F.concat(F.lit("Top title keywords: "), F.col("top_keywords"),
                       F.lit(" — use these in your titles"))),
        _rule("top_channel", F.lit(True),
              F.concat(F.lit("Most-viewed channel: "), empty_if_null(F.col("top_channel")), F.lit(" ("),
                       with_commas(F.col("top_views")),
                       F.lit(" views on top video) — analyze their format"))),
        _rule("recent", F.col("recent_avg").isNotNull(),
              F.concat(F.lit("Videos from last 30 days average "), with_commas(F.col("recent_avg")),
                       F.lit(" views — publishing frequently keeps you relevant"))),
        _rule("outlier", F.col("out_rate").isNotNull(),
              F.concat(F.lit('Highest engagement video: "'),
                       empty_if_null(F.substring(F.col("out_title"), 1, 60)), F.lit('..." ('),
                       shortest_decimal(F.col("out_rate")),
                       F.lit("% engagement rate) — study this format"))),
    )
    exploded = j.select(*by, F.posexplode(F.array_compact(rules)).alias("_p", "_r"))
    return exploded.select(*by, (F.col("_p") + 1).cast("int").alias("pos"),
                           F.col("_r.rule").alias("rule"), F.col("_r.message").alias("message"))
