"""Stored API payloads: accepting, parsing and flattening them with declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import integer_text, known_integer
from trendlens.operators.current import latest_per_key
from trendlens.schemas import CHANNEL_BODY, SEARCH_BODY, VIDEO_BODY


def complete_object(body: Column) -> Column:
    """True when the text is one complete JSON object: not cut off, and nothing follows it.

    Put into an array before one more element, such a text gives an array of exactly two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone & body.rlike(r"\}\s*$"), F.lit(False))


def unique_searches(search_responses: DataFrame) -> DataFrame:
    """Stored search pages with exact repeats collapsed (copies share response_id)."""
    return search_responses.dropDuplicates(["response_id"])


def unique_lookups(responses: DataFrame) -> DataFrame:
    """Stored lookup batches with exact repeats collapsed (copies share fetch_seq)."""
    return responses.dropDuplicates(["fetch_seq"])


def accepted_searches(search_responses: DataFrame) -> DataFrame:
    """Search pages that can feed a run: answered, complete and with a list of items, be it empty."""
    return search_responses.where((F.col("http_status") == 200) & complete_object(F.col("body"))
                                  & F.from_json("body", SEARCH_BODY)["items"].isNotNull())


def search_hits(search_responses: DataFrame) -> DataFrame:
    """One row per search result item with a videoId; hit_pos counts every item from 1.

    Pages are parsed before their copies are dropped, so only video ids are shuffled.
    """
    page = ["response_id", "niche", "run_at", "keyword_pos", "keyword", "page"]
    accepted = search_responses.where((F.col("http_status") == 200) & complete_object(F.col("body")))
    ids = unique_searches(accepted.select(*page, F.from_json("body", SEARCH_BODY)["items"]["id"]["videoId"].alias("_ids")))
    return ids.select(*page, F.posexplode("_ids").alias("_p", "video_id")).where(F.col("video_id").isNotNull()).select(
        *page, (F.col("_p") + 1).cast("int").alias("hit_pos"), "video_id")


def _items(responses: DataFrame, schema) -> DataFrame:
    accepted = responses.where(complete_object(F.col("body")))
    return accepted.select("fetch_seq", "niche", "run_at",
                           F.posexplode(F.from_json("body", schema)["items"]).alias("item_pos", "it")) \
                   .where(F.col("it.id").isNotNull())


def video_detail_candidates(video_responses: DataFrame) -> DataFrame:
    """Every video item with an id, flattened, with its fetch_seq and item position."""
    return _items(video_responses, VIDEO_BODY).select(
        "niche", "run_at", F.col("it.id").alias("video_id"), "fetch_seq", "item_pos",
        F.coalesce(F.col("it.snippet.title"), F.lit("")).alias("title"),
        F.coalesce(F.col("it.snippet.channelId"), F.lit("")).alias("channel_id"),
        F.coalesce(F.col("it.snippet.channelTitle"), F.lit("")).alias("channel_title"),
        F.coalesce(F.col("it.snippet.publishedAt"), F.lit("")).alias("published_at"),
        F.coalesce(F.col("it.snippet.thumbnails.high.url"), F.lit("")).alias("thumbnail_url"),
        integer_text(F.col("it.statistics.viewCount")).alias("view_count"),
        integer_text(F.col("it.statistics.likeCount")).alias("like_count"),
        integer_text(F.col("it.statistics.commentCount")).alias("comment_count"))


DETAIL_KEY = ["niche", "run_at", "video_id"]
DETAIL_ORDER = ["fetch_seq", "item_pos"]


def video_details(video_responses: DataFrame) -> DataFrame:
    """One row per (niche, run_at, video_id): the item of the greatest fetch_seq, later item on ties."""
    best = latest_per_key(video_detail_candidates(video_responses), DETAIL_KEY, DETAIL_ORDER)
    return best.drop("item_pos")


def channel_stats(channel_responses: DataFrame) -> DataFrame:
    """Subscriber count per (niche, run_at, channel_id) from the greatest fetch_seq."""
    items = _items(channel_responses, CHANNEL_BODY).select(
        "niche", "run_at", F.col("it.id").alias("channel_id"), "fetch_seq", "item_pos",
        integer_text(F.col("it.statistics.subscriberCount")).alias("subscriber_count"))
    best = latest_per_key(items, ["niche", "run_at", "channel_id"], ["fetch_seq", "item_pos"])
    return best.select("niche", "run_at", "channel_id", "subscriber_count")


def known_subscribers(channel_responses: DataFrame) -> DataFrame:
    """The subscriber count that each lookup run learned of a channel, in whichever niche it ran.

    A missing, empty or hidden count says nothing, while 0 is a count.  The greatest fetch_seq wins, then the later item.
    """
    stats = F.col("it.statistics")
    known = F.when(~F.coalesce(F.lower(F.trim(stats["hiddenSubscriberCount"])) == "true", F.lit(False)), known_integer(stats["subscriberCount"]))
    items = _items(channel_responses, CHANNEL_BODY).select(
        "run_at", F.col("it.id").alias("channel_id"), "fetch_seq", "item_pos", known.alias("subscriber_count")).where("subscriber_count is not null")
    return items.groupBy("channel_id", "run_at").agg(F.max_by("subscriber_count", F.struct("fetch_seq", "item_pos")).alias("subscriber_count"))


def rejected_payloads(search_responses: DataFrame, video_responses: DataFrame,
                      channel_responses: DataFrame) -> DataFrame:
    """Stored rows that cannot feed a run, with the first reason that applies."""
    def reason(df: DataFrame, schema, http: bool) -> Column:
        body = F.col("body")
        items = F.from_json(body, schema)["items"]
        r = F.when(body.isNull(), F.lit("null_body")) \
             .when(~complete_object(body), F.lit("unparseable")) \
             .when(items.isNull(), F.lit("no_items"))
        if http:
            r = F.when(F.col("http_status") != 200, F.lit("http_error")).otherwise(r)
        return r

    s = unique_searches(search_responses)
    s = s.select(F.lit("search_responses").alias("source"), F.col("response_id").alias("row_key"),
                 "niche", "run_at", reason(s, SEARCH_BODY, True).alias("reason"))
    v = unique_lookups(video_responses)
    v = v.select(F.lit("video_responses").alias("source"), F.col("fetch_seq").alias("row_key"),
                 "niche", "run_at", reason(v, VIDEO_BODY, False).alias("reason"))
    c = unique_lookups(channel_responses)
    c = c.select(F.lit("channel_responses").alias("source"), F.col("fetch_seq").alias("row_key"),
                 "niche", "run_at", reason(c, CHANNEL_BODY, False).alias("reason"))
    return s.unionByName(v).unionByName(c).where(F.col("reason").isNotNull())
