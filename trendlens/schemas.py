"""Declared schemas of the stored tables and of the JSON payloads."""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The twelve columns of the raw report file, in file order.
RAW_COLUMNS = [
    "video_id", "title", "channel_id", "channel_title", "published_at",
    "days_since_published", "view_count", "like_count", "comment_count",
    "thumbnail_url", "subscriber_count", "search_keyword",
]
RUN_KEY = ["niche", "run_at"]
VIDEO_KEY = ["niche", "run_at", "video_id"]

# Raw per-run video rows as loaded: every report cell is text.
SNAPSHOT = _struct(*[(c, S) for c in RAW_COLUMNS], ("niche", S), ("run_at", TS), ("loaded_at", TS))

SEARCH_TERMS = _struct(("term_id", L), ("niche", S), ("keyword_pos", I), ("keyword", S))
STOP_WORDS = _struct(("word", S))
SEARCH_RESPONSES = _struct(("response_id", L), ("niche", S), ("run_at", TS), ("keyword_pos", I),
                           ("keyword", S), ("page", I), ("fetched_at", TS), ("http_status", I),
                           ("body", S))
VIDEO_RESPONSES = _struct(("fetch_seq", L), ("niche", S), ("run_at", TS), ("fetched_at", TS), ("body", S))
CHANNEL_RESPONSES = VIDEO_RESPONSES
NEWS_SUMMARIES = _struct(("report_id", S), ("niche", S), ("report_date", T.DateType()),
                         ("created_at", TS), ("text", S))

TABLE_SCHEMAS = {
    "video_snapshots": SNAPSHOT,
    "search_terms": SEARCH_TERMS,
    "stop_words": STOP_WORDS,
    "search_responses": SEARCH_RESPONSES,
    "video_responses": VIDEO_RESPONSES,
    "channel_responses": CHANNEL_RESPONSES,
    "news_summaries": NEWS_SUMMARIES,
}

# Payload bodies: only the fields the jobs read are declared.
SEARCH_BODY = _struct(("items", T.ArrayType(_struct(("id", _struct(("kind", S), ("videoId", S)))))))
VIDEO_BODY = _struct(("items", T.ArrayType(_struct(
    ("id", S),
    ("snippet", _struct(("title", S), ("channelId", S), ("channelTitle", S), ("publishedAt", S),
                        ("thumbnails", _struct(("high", _struct(("url", S))))))),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("commentCount", S)))))))
CHANNEL_BODY = _struct(("items", T.ArrayType(_struct(
    ("id", S), ("statistics", _struct(("subscriberCount", S), ("hiddenSubscriberCount", S)))))))

# Collected raw table (typed), as the analysis receives it.
RAW_VIDEOS = _struct(("video_id", S), ("title", S), ("channel_id", S), ("channel_title", S),
                     ("published_at", S), ("days_since_published", D), ("view_count", L),
                     ("like_count", L), ("comment_count", L), ("thumbnail_url", S),
                     ("subscriber_count", L), ("search_keyword", S), ("niche", S), ("run_at", TS))

ANALYZED = T.StructType(RAW_VIDEOS.fields + [
    T.StructField("engagement_rate", D, True), T.StructField("views_per_day", L, True),
    T.StructField("rank_by_views", L, True), T.StructField("rank_by_engagement", L, True),
    T.StructField("rank_by_growth", L, True)])
