"""Streams and the backfill survive stops and restarts: results equal one uninterrupted pass."""

import datetime as dt
import os
import tempfile

import pytest

from trendlens.operators.current import current_snapshots
from trendlens.schemas import SNAPSHOT
from trendlens.sources import payloads
from trendlens.sources.store import append_latest
from trendlens.sources.tables import read_table
from trendlens.streaming import jobs
from tests.conftest import data_dir
from tests.helpers import RUN, snapshot_row


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _land(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_raw_upsert_stream_with_restarts_and_late_rows(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    t = RUN + dt.timedelta(minutes=1)
    # Batches arrive out of load order; a late reload, an exact repeat and an older row follow.
    b1 = [snapshot_row("a", views="1", loaded_at=t), snapshot_row("b", views="7", loaded_at=t)]
    b2 = [snapshot_row("a", views="3", loaded_at=t + dt.timedelta(days=4)), snapshot_row("b", views="7", loaded_at=t)]
    b3 = [snapshot_row("a", views="2", loaded_at=t + dt.timedelta(days=1)),
          snapshot_row("c", title="new, \"quoted\"\nline", loaded_at=t)]
    table, ckpt = os.path.join(work, "current"), os.path.join(work, "ckpt")
    source = os.path.join(landing, "*", "*.parquet")
    _land(spark, landing, b1, SNAPSHOT, "part1")
    jobs.upsert_raw_stream(spark, source, table, ckpt, max_files=1)
    _land(spark, landing, b2, SNAPSHOT, "part2")
    jobs.upsert_raw_stream(spark, source, table, ckpt, max_files=1)
    jobs.upsert_raw_stream(spark, source, table, ckpt, max_files=1)
    _land(spark, landing, b3, SNAPSHOT, "part3")
    jobs.upsert_raw_stream(spark, source, table, ckpt, max_files=1)
    got = jobs.read_current(spark, table)
    everything = spark.createDataFrame(b1 + b2 + b3, SNAPSHOT)
    assert _rows(got) == _rows(current_snapshots(everything))
    views = {r.video_id: r.view_count for r in got.collect()}
    assert views == {"a": "3", "b": "7", "c": "1000"}


def test_search_hits_stream_exactly_once(spark):
    root = data_dir("odd")
    source = read_table(spark, root, "search_responses")
    work = tempfile.mkdtemp(prefix="run-")
    landing, out, ckpt = (os.path.join(work, p) for p in ("landing", "hits", "ckpt"))
    halves = source.randomSplit([0.5, 0.5], seed=1)
    halves[0].write.parquet(os.path.join(landing, "a"))
    jobs.append_hits_stream(spark, os.path.join(landing, "*", "*.parquet"), out, ckpt)
    # The same pages delivered again, plus the rest, after a restart.
    halves[0].write.parquet(os.path.join(landing, "b"))
    halves[1].write.parquet(os.path.join(landing, "c"))
    jobs.append_hits_stream(spark, os.path.join(landing, "*", "*.parquet"), out, ckpt)
    jobs.append_hits_stream(spark, os.path.join(landing, "*", "*.parquet"), out, ckpt)
    assert _rows(jobs.read_hits(spark, out)) == _rows(payloads.search_hits(source))


def test_details_upsert_stream_out_of_order(spark):
    root = data_dir("odd")
    source = read_table(spark, root, "video_responses")
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    parts = source.randomSplit([0.3, 0.3, 0.4], seed=5)
    glob = os.path.join(landing, "*", "*.parquet")
    table, ckpt = os.path.join(work, "details"), os.path.join(work, "ckpt")
    # Later fetches land first; the first part is then delivered twice.
    for name, part in (("p2", parts[2]), ("p0", parts[0])):
        part.write.parquet(os.path.join(landing, name))
        jobs.upsert_details_stream(spark, glob, table, ckpt)
    parts[1].write.parquet(os.path.join(landing, "p1"))
    parts[0].write.parquet(os.path.join(landing, "p0-again"))
    jobs.upsert_details_stream(spark, glob, table, ckpt, max_files=1)
    assert _rows(jobs.read_details(spark, table)) == _rows(payloads.video_details(source))


def test_running_channel_totals_follow_reloads(spark):
    from trendlens.operators.metrics import coerce_counts
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    glob = os.path.join(landing, "*", "*.parquet")
    t = RUN + dt.timedelta(minutes=1)
    b1 = [snapshot_row("a", channel_title="A", views="10", loaded_at=t),
          snapshot_row("b", channel_title="A", views="5", loaded_at=t),
          snapshot_row("c", channel_title="", views="7", loaded_at=t)]
    b2 = [snapshot_row("a", channel_title="B", views="12", loaded_at=t + dt.timedelta(hours=2)),
          snapshot_row("b", channel_title="A", views="1", loaded_at=t - dt.timedelta(hours=2))]
    current, totals, ckpt = (os.path.join(work, p) for p in ("current", "totals", "ckpt"))
    _land(spark, landing, b1, SNAPSHOT, "b1")
    jobs.running_totals_stream(spark, glob, current, totals, ckpt, jobs.channel_totals)
    _land(spark, landing, b2, SNAPSHOT, "b2")
    jobs.running_totals_stream(spark, glob, current, totals, ckpt, jobs.channel_totals)
    got = {(r.channel_title, r.total_views, r.video_count)
           for r in jobs.read_totals(spark, totals, ["channel_title", "total_views", "video_count"]).collect()}
    assert got == {("A", 5, 1), ("B", 12, 1)}
    expected = jobs.channel_totals(current_snapshots(spark.createDataFrame(b1 + b2, SNAPSHOT)))
    assert {(r.channel_title, r.total_views, r.video_count) for r in expected.collect()} == got
    assert coerce_counts(jobs.read_current(spark, current)).count() == 3
    # The reloaded run names no channel any more, so none of its totals may stay.
    b3 = [snapshot_row(v, channel_title="", loaded_at=t + dt.timedelta(days=2)) for v in "ab"]
    _land(spark, landing, b3, SNAPSHOT, "b3")
    jobs.running_totals_stream(spark, glob, current, totals, ckpt, jobs.channel_totals)
    assert jobs.read_totals(spark, totals, ["channel_title", "total_views", "video_count"]).collect() == []


def test_adding_the_same_loads_twice_changes_nothing(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "current")
    rows = spark.createDataFrame([snapshot_row("a", views="1"), snapshot_row("b", niche="2024")], SNAPSHOT)
    for _ in range(2):
        append_latest(rows, table, jobs.VIDEO_KEY, jobs.SNAPSHOT_ORDER)
        assert _rows(jobs.read_current(spark, table)) == _rows(rows)
