"""Erasing channels: only what belongs to them goes.  All channels and payloads here are made up for the test."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from trendlens.schemas import CHANNEL_RESPONSES, SEARCH_RESPONSES, VIDEO_RESPONSES
from trendlens.sources.erasure import erase_channels, ids_to_erase, without_items
from trendlens.sources.tables import read_table, table_path
from tests.conftest import data_dir
from tests.helpers import RUN, snapshot_row, snapshots

TABLES = ["video_snapshots", "search_responses", "video_responses", "channel_responses"]


def test_the_rest_of_a_body_keeps_its_text():
    body = '{ "n": {"items": [1]}, "items" : [ {"id": "a\\u00e9]"},\n{"id":"b"},\n{"id": 1.50} ] , "next": "}" }'
    assert without_items(body, [1]) == '{ "n": {"items": [1]}, "items" : [ {"id": "a\\u00e9]"},\n{"id": 1.50} ] , "next": "}" }'
    assert json.loads(without_items(body, [0, 1, 2])) == {"n": {"items": [1]}, "items": [], "next": "}"}
    assert without_items('{"items": [{"id": "a"}', [0]) == ""


def lookup(seq, items):
    return (seq, "n1", RUN, RUN, items if items is None or isinstance(items, str) else json.dumps({"items": items}))


def video(name, channel):
    return {"id": name, "snippet": {"channelId": channel, "title": "says \"gone\""}}


def store(spark, root, rows, searches, videos, channels):
    pages = [(i, "n1", RUN, 1, "kw", 1, RUN, 200, body if isinstance(body, str) else json.dumps({"items": body})) for i, body in enumerate(searches)]
    for name, df in zip(TABLES, [snapshots(spark, rows), spark.createDataFrame(pages, SEARCH_RESPONSES),
                                 spark.createDataFrame(videos, VIDEO_RESPONSES), spark.createDataFrame(channels, CHANNEL_RESPONSES)]):
        df.write.parquet(table_path(root, name))


def bodies(spark, root, table):
    return sorted((str(r.body) for r in read_table(spark, root, table).collect()))


def test_what_goes_and_what_stays(spark):
    work = tempfile.mkdtemp(prefix="run-")
    rows = [snapshot_row("v1", channel_id="gone"), snapshot_row("v1", channel_id="gone"), snapshot_row("v1", channel_id="kept"),
            snapshot_row("v2", channel_id="Gone"), snapshot_row("v3", channel_id=None), snapshot_row("v4", channel_id="also")]
    hit = lambda v, **more: {"id": {"kind": "video", "videoId": v} | more}
    searches = [[hit("v1"), hit("v2"), hit("v3")], [hit("x", channelId="gone"), hit("V1")], '{"items": [{"id": {"videoId": "v1"}}, {"id"',
                '{"items": [{"id": {"videoId": "v1', '{"error": "v1"}']
    videos = [lookup(1, [video("v3", "gone"), video("v2", "Gone"), video("v4", "gone")]), lookup(1, [video("v3", "gone"), video("v2", "Gone"), video("v4", "gone")]), lookup(2, None)]
    channels = [lookup(1, [{"id": "gone"}, {"id": "Gone"}]), lookup(2, '{"items": [{"id": "Gone"}], "x": "gone"}')]
    store(spark, f"{work}/a", rows, searches, videos, channels)
    asked = spark.createDataFrame([("gone",), ("gone",), ("also",), ("unknown",), (None,)], "channel_id string")
    got = {r[0]: tuple(r)[1:] for r in erase_channels(spark, f"{work}/a", asked, f"{work}/b").collect()}
    # v4 belongs to both channels and counts for both.
    assert got == {"gone": (3, 5, 3, 4, 1), "also": (1, 1, 0, 2, 0), "unknown": (0, 0, 0, 0, 0)}
    assert [r.video_id for r in read_table(spark, f"{work}/b", "video_snapshots").collect()] == ["v2"]
    assert bodies(spark, f"{work}/b", "search_responses") == sorted(
        [json.dumps({"items": [hit("v2")]}), json.dumps({"items": [hit("V1")]}), "", '{"items": [{"id": {"videoId": "v1', '{"error": "v1"}'])
    assert bodies(spark, f"{work}/b", "video_responses") == sorted([json.dumps({"items": [video("v2", "Gone")]})] * 2 + ["None"])
    assert bodies(spark, f"{work}/b", "channel_responses") == sorted([json.dumps({"items": [{"id": "Gone"}]}), '{"items": [{"id": "Gone"}], "x": "gone"}'])


def test_a_second_pass_finds_nothing(spark):
    root, work = data_dir("odd"), tempfile.mkdtemp(prefix="run-")
    asked = read_table(spark, root, "video_snapshots").select("channel_id").where("channel_id like '%1'").distinct()
    first = erase_channels(spark, root, asked, os.path.join(work, "1")).collect()
    again = erase_channels(spark, os.path.join(work, "1"), asked, os.path.join(work, "2")).collect()
    assert sum(r.snapshot_rows for r in first) > 0 and sum(r.video_items for r in first) > 0
    assert len(again) == len(first) and all(sum(tuple(r)[1:]) == 0 for r in again)
    for table in TABLES:
        one, two = (read_table(spark, os.path.join(work, n), table) for n in "12")
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()
        assert one.count() == read_table(spark, root, table).count() or table == "video_snapshots"
    left = read_table(spark, os.path.join(work, "1"), "video_responses").where(F.col("body").rlike('"[^"]*1"'))
    names = {r.channel_id for r in asked.collect()}
    assert not any(f'"{n}"' in r.body for r in left.collect() for n in names)


def test_no_list_of_ids_passes_through_the_driver(spark):
    work = tempfile.mkdtemp(prefix="run-")
    rows = [snapshot_row(f"v{i}", channel_id=f"c{i % 3}") for i in range(9)]
    seen = [video(f"v{i}", f"c{i % 3}") for i in range(9)]
    store(spark, f"{work}/a", rows, [[{"id": {"videoId": "v1"}}]], [lookup(1, seen)], [lookup(1, [{"id": "c1"}, {"id": "c2"}])])
    asked = spark.createDataFrame([("c1",)], "channel_id string")
    lists = ids_to_erase(asked, *(read_table(spark, f"{work}/a", t) for t in ("video_snapshots", "video_responses")))
    for df, n in ((lists, 4), (erase_channels(spark, f"{work}/a", asked, f"{work}/b"), 1)):
        plan = df._jdf.queryExecution().executedPlan()
        assert df._jdf.collectAsList().size() == n  # the plan is settled only by running it
        assert "SortMergeJoin" in plan.toString() and "Broadcast" not in plan.toString()
