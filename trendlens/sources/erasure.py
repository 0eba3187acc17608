"""Erasing channels and their videos from the stored tables and payloads.

Ids compare exactly, case kept.  Only what must go is taken out of a stored body: the rest of its text stays
as it was, spaces and escapes included.

The lists of ids and edits grow with the store.  Joins with them sort both sides (``merge``), so that no list passes
through the driver to be sent to every machine.
"""

from __future__ import annotations

import json
import re
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendlens.sources.payloads import complete_object
from trendlens.sources.tables import read_table, table_path

ITEMS = "items array<string>"
ITEM_IDS = "id string, snippet struct<channelId: string>"
NESTED_ID = "videoId string, channelId string"
# Receipt column of each payload table.
RECEIPTS = {"search_responses": "search_items", "video_responses": "video_items", "channel_responses": "channel_items"}

_BETWEEN = re.compile(r"[\s,:]*")


def _item_spans(body: str) -> list[tuple[int, int]]:
    """Start and end of each element of the body's own ``items`` list."""
    value = json.JSONDecoder(strict=False).raw_decode
    after = lambda at: _BETWEEN.match(body, at).end()
    at = after(body.index("{") + 1)
    while body[at] != "}":
        name, at = value(body, at)
        at = after(at)
        if name == "items":
            spans, at = [], after(at + 1)
            while body[at] != "]":
                spans.append((at, value(body, at)[1]))
                at = after(spans[-1][1])
            return spans
        at = after(value(body, at)[1])
    return []


def without_items(body: str, places: list[int]) -> str:
    """``body`` without the items at ``places`` (from 0); empty text when it can't be read."""
    try:
        spans = _item_spans(body)
    except (ValueError, IndexError):
        return ""
    gone = set(places)
    kept = [body[a:b] for i, (a, b) in enumerate(spans) if i not in gone]
    between = body[spans[0][1]:spans[1][0]] if len(spans) > 1 else ""
    return body[:spans[0][0]] + between.join(kept) + body[spans[-1][1]:]


def _body_key() -> Column:
    return F.unhex(F.sha2("body", 256))


@F.pandas_udf(StringType())
def _cut_items(body: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series([None if b is None else without_items(b, p) for b, p in zip(body, places)], dtype=object)


def _items(responses: DataFrame) -> DataFrame:
    """body_key, place, ids and owner of every item in complete bodies."""
    whole = responses.where(complete_object(F.col("body"))).select(
        _body_key().alias("body_key"), F.posexplode(F.from_json("body", ITEMS)["items"]).alias("place", "item"))
    whole = whole.withColumn("it", F.from_json("item", ITEM_IDS))
    nested = F.from_json("it.id", NESTED_ID)
    owner = F.col("it.snippet.channelId")
    ids = F.array_distinct(F.array_compact(F.array("it.id", nested["videoId"], nested["channelId"], owner)))
    return whole.select("body_key", "place", F.col("it.id").alias("item_id"), owner.alias("owner"), ids.alias("ids"))


def ids_to_erase(requests: DataFrame, snapshots: DataFrame, video_responses: DataFrame) -> DataFrame:
    """``channel_id`` of each request with every ``id`` that goes with it: its own and those of its videos."""
    wanted = requests.select("channel_id").where("channel_id is not null").distinct()
    videos = snapshots.select("channel_id", F.col("video_id").alias("id")).unionByName(
        _items(video_responses).select(F.col("owner").alias("channel_id"), F.col("item_id").alias("id")))
    owned = videos.where("id is not null").distinct().join(wanted.hint("merge"), "channel_id", "left_semi")
    return owned.select("channel_id", "id", F.lit(True).alias("is_video")).unionByName(
        wanted.select("channel_id", F.col("channel_id").alias("id"), F.lit(False).alias("is_video")))


def _clean_bodies(responses: DataFrame, found: DataFrame, ids: DataFrame) -> DataFrame:
    """``responses`` without the ``found`` items; broken bodies that hold one of ``ids`` in quotes become empty."""
    broken = responses.where(F.col("body").isNotNull() & ~complete_object(F.col("body"))).select(_body_key().alias("body_key"), F.split("body", '"').alias("parts"))
    # What stands between two neighbouring quotes, wherever strings begin in a text that was cut off.
    quoted = broken.where(F.size("parts") > 2).select("body_key", F.explode(F.slice("parts", F.lit(2), F.size("parts") - 2)).alias("id"))
    emptied = quoted.join(ids.select("id").distinct().hint("merge"), "id", "left_semi").select("body_key", F.array().cast("array<int>").alias("places")).distinct()
    edits = found.groupBy("body_key").agg(F.collect_set("place").alias("places")).unionByName(emptied)
    joined = responses.withColumn("body_key", _body_key()).join(edits.hint("merge"), "body_key", "left")
    # Only bodies that lose an item are handed to Python.
    cut = _cut_items(F.when(F.size("places") > 0, F.col("body")), F.col("places"))
    body = F.when(F.col("places").isNull(), F.col("body")).when(F.size("places") == 0, F.lit("")).otherwise(cut)
    return joined.withColumn("body", body).select(*responses.columns)


def erase_channels(spark: SparkSession, root: str, requests: DataFrame, out: str) -> DataFrame:
    """Write the snapshots and payload tables of ``root`` to ``out`` without the channels of ``requests``.

    Returns a receipt per requested channel: its videos and the rows and items erased for it, repeated rows
    included.  What belongs to two requested channels counts for both.  ``root`` stays as it is; readers move to ``out``.
    """
    snapshots = read_table(spark, root, "video_snapshots")
    ids = ids_to_erase(requests, snapshots, read_table(spark, root, "video_responses")).checkpoint()
    videos = ids.where("is_video").select("channel_id", F.col("id").alias("video_id"))
    snapshots.join(videos.select("video_id").distinct().hint("merge"), "video_id", "left_anti") \
        .select(*snapshots.columns).write.parquet(table_path(out, "video_snapshots"))
    rows = snapshots.groupBy("video_id").agg(F.count("*").alias("snapshot_rows"))
    receipts = [ids.select("channel_id", F.col("is_video").cast("long").alias("videos")),
                videos.join(rows.hint("merge"), "video_id").select("channel_id", "snapshot_rows")]
    for table, name in RECEIPTS.items():
        responses = read_table(spark, root, table)
        items = _items(responses).select("body_key", "place", F.explode("ids").alias("id"))
        found = items.join(ids.select("channel_id", "id").hint("merge"), "id").select("channel_id", "body_key", "place").distinct().checkpoint()
        _clean_bodies(responses, found, ids).write.parquet(table_path(out, table))
        copies = responses.groupBy(_body_key().alias("body_key")).agg(F.count("*").alias(name))
        receipts.append(found.join(copies.hint("merge"), "body_key").select("channel_id", name))
    # ``ids`` holds every requested channel, so each gets a receipt.
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), receipts)
    return counts.groupBy("channel_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns[1:]])
