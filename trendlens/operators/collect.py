"""Collection: from search hits and lookups to the raw per-run video table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import phrase_terms
from trendlens.functions.numbers import count_value
from trendlens.functions.time import age_days, parse_iso_instant
from trendlens.operators.ranking import top_k
from trendlens.schemas import RAW_COLUMNS, RUN_KEY

LOOKBACK_DAYS = 90


def _recent(published: Column) -> Column:
    """Published at most 90 times 24 hours before the run, whatever clock changes lie between."""
    return F.unix_micros(published) >= F.unix_micros("run_at") - LOOKBACK_DAYS * 86_400 * 1_000_000


def first_keyword(hits: DataFrame) -> DataFrame:
    """Each video found in a run gets the keyword of its smallest keyword_pos."""
    best = F.min(F.struct("keyword_pos", "keyword")).alias("_k")
    return hits.groupBy("niche", "run_at", "video_id").agg(best) \
               .select("niche", "run_at", "video_id", "_k.keyword_pos", "_k.keyword")


def top_hits_per_keyword(hits: DataFrame, k: int = 50) -> DataFrame:
    """The first k hits of each keyword in result order (page, response, item position)."""
    out = top_k(hits, RUN_KEY + ["keyword_pos"], [F.col("page"), F.col("response_id"), F.col("hit_pos")],
                k, pos="rank")
    return out.select("niche", "run_at", "keyword_pos", F.col("rank").cast("int"), "video_id")


def detail_channels(details: DataFrame) -> DataFrame:
    """Distinct non-empty channel ids behind the detailed videos of each run."""
    return details.where(F.col("channel_id") != "").select("niche", "run_at", "channel_id").distinct()


def raw_videos(hits: DataFrame, details: DataFrame, channels: DataFrame) -> DataFrame:
    """The 14-column raw table: first keyword, latest details, subscribers, age at the run."""
    kw = first_keyword(hits).select("niche", "run_at", "video_id", F.col("keyword").alias("search_keyword"))
    j = kw.join(details, ["niche", "run_at", "video_id"], "inner") \
          .join(channels, ["niche", "run_at", "channel_id"], "left")
    published = parse_iso_instant(F.col("published_at"))
    cols = {
        "days_since_published": age_days(F.col("run_at"), published),
        "subscriber_count": F.coalesce(F.col("subscriber_count"), F.lit(0).cast("bigint")),
    }
    return j.select(*[cols.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS], "niche", "run_at")


def run_stats(searches: DataFrame, hits: DataFrame, details: DataFrame, channels: DataFrame) -> DataFrame:
    """Per-run collection counts."""
    from trendlens.sources.payloads import complete_object
    base = searches.groupBy(*RUN_KEY).agg(
        F.count_distinct("keyword_pos").alias("keywords_searched"),
        F.count_if((F.col("http_status") != 200) | ~complete_object(F.col("body"))).alias("failed_responses"))
    h = hits.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("hits"))
    uniq = hits.select("niche", "run_at", "video_id").distinct()
    det = uniq.join(details.select("niche", "run_at", "video_id", "channel_id"),
                    ["niche", "run_at", "video_id"], "left")
    found = det.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("unique_videos"),
        F.count("channel_id").alias("detailed_videos"))
    ch = det.where(F.col("channel_id") != "").select("niche", "run_at", "channel_id").distinct() \
            .join(channels.select("niche", "run_at", "channel_id", F.lit(1).alias("_has")),
                  ["niche", "run_at", "channel_id"], "left") \
            .groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("channels"),
                                   F.count("_has").alias("channels_with_stats"))
    out = base.join(h, RUN_KEY, "left").join(found, RUN_KEY, "left").join(ch, RUN_KEY, "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
    return out.select(*RUN_KEY, "keywords_searched", "failed_responses", zero("hits"), zero("unique_videos"),
                      zero("detailed_videos"), zero("channels"), zero("channels_with_stats"))


def keyword_overlap(hits: DataFrame) -> DataFrame:
    """Per run and phrase: distinct videos found, first claims, and videos claimed earlier."""
    per = hits.select("niche", "run_at", "keyword_pos", "keyword", "video_id").distinct()
    first = per.groupBy("niche", "run_at", "video_id").agg(F.min("keyword_pos").alias("_first"))
    j = per.join(first, ["niche", "run_at", "video_id"])
    out = j.groupBy("niche", "run_at", "keyword_pos").agg(
        F.first("keyword").alias("keyword"),
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("_first") == F.col("keyword_pos")).alias("first_claims"))
    return out.select("niche", "run_at", "keyword_pos", "keyword", "hits", "first_claims",
                      (F.col("hits") - F.col("first_claims")).alias("overlap"))


def _title_terms() -> Column:
    return F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _holds_terms(title_terms: str, terms: Column | str) -> Column:
    return F.forall(terms, lambda t: F.array_contains(F.col(title_terms), t))


def search_recall(hits: DataFrame, current: DataFrame, terms: DataFrame) -> DataFrame:
    """Per run and phrase: stored hits, and how many of them the catalogue holds, matches and finds."""
    phrase, video = RUN_KEY + ["keyword_pos", "keyword"], RUN_KEY + ["video_id"]
    stored = current.select(*video, F.lit(True).alias("_stored"), _title_terms().alias("_tok"),
                            _recent(parse_iso_instant(F.col("published_at"))).alias("_is_recent"))
    found = keyword_search(current, terms).select(*phrase, "video_id", F.lit(True).alias("_found"))
    each = hits.select(*phrase, "video_id").distinct().join(stored, video, "left").join(found, phrase + ["video_id"], "left")
    matches = F.col("_is_recent") & _holds_terms("_tok", phrase_terms(F.col("keyword")))
    out = each.groupBy(*phrase).agg(F.count(F.lit(1)).alias("hits"), F.count("_stored").alias("in_catalogue"),
                                    F.count_if(matches).alias("title_matches"), F.count("_found").alias("found"))
    return out.withColumn("recall", F.col("found") / F.col("hits"))


def keyword_search(current: DataFrame, terms: DataFrame, k: int = 50) -> DataFrame:
    """Catalogue search: per run and phrase, the k most-viewed recent videos whose title
    tokens include every phrase term."""
    published = parse_iso_instant(F.col("published_at"))
    cat = current.select("niche", "run_at", "video_id",
                         _title_terms().alias("_tok"),
                         count_value(F.col("view_count")).alias("view_count"),
                         published.alias("_pub")) \
                 .where(F.col("_tok").isNotNull() & _recent(F.col("_pub")))
    phrases = terms.select("niche", "keyword_pos", "keyword", phrase_terms(F.col("keyword")).alias("_terms"))
    matched = cat.join(phrases, "niche") \
                 .where(_holds_terms("_tok", "_terms"))
    out = top_k(matched, RUN_KEY + ["keyword_pos"], [F.col("view_count").desc(), F.col("video_id").asc()],
                k, pos="hit_pos")
    return out.select("niche", "run_at", "keyword_pos", "keyword", F.col("hit_pos").cast("int"),
                      "video_id", "view_count")


def published_within(current: DataFrame) -> DataFrame:
    """Rows published at or after run_at minus 90 days (later than the run is kept)."""
    ts = parse_iso_instant(F.col("published_at"))
    return current.select("niche", "run_at", "video_id", ts.alias("published_ts")) \
                  .where(_recent(F.col("published_ts")))


def run_ages(current: DataFrame) -> DataFrame:
    ts = parse_iso_instant(F.col("published_at"))
    return current.select("niche", "run_at", "video_id", ts.alias("published_ts"),
                          age_days(F.col("run_at"), ts).alias("age_days"))
