"""Subscribers known at a run, overdue details and clean table versions, on made-up payloads."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trendlens.operators import history
from trendlens.operators.ranking import rank_desc, ranks_desc
from trendlens.plans import analysis, collection, history as history_plans
from trendlens.schemas import CHANNEL_RESPONSES, SEARCH_RESPONSES, VIDEO_RESPONSES
from trendlens.sources import payloads, versions
from trendlens.streaming import overdue
from tests.conftest import data_dir
from tests.helpers import RUN

DAY, MINUTE = dt.timedelta(days=1), dt.timedelta(minutes=1)


def lookup(seq, run, items):
    return (seq, "n1", run, run + MINUTE, items if isinstance(items, str) or items is None else json.dumps({"items": items}))


def channel(name, count=None, **more):
    return {"id": name, "statistics": ({"subscriberCount": count} if count is not None else {}) | more}


def test_last_known_subscribers(spark):
    looked_up = [
        lookup(1, RUN, [channel("A", "100"), channel("B", "0"), channel("a", "7")]), lookup(2, RUN + DAY, [channel("A", "999", hiddenSubscriberCount=True)]),
        lookup(3, RUN + 3 * DAY, [channel("A", "110"), channel("A", "120"), channel("B", "many")]), lookup(2, RUN + 3 * DAY, [channel("A", "130")]),
        lookup(9, RUN + 4 * DAY, '{"items": [{"id": "A", "statistics": {"subscriberCount": "5"'), lookup(10, RUN + 4 * DAY, [channel("A")]), lookup(11, RUN, None)]
    videos = [("n1", RUN + 2 * DAY, "v1", "A"), ("n2", RUN - DAY, "v2", "A"), ("n2", RUN, "v3", "A"), ("n1", RUN + 9 * DAY, "v4", "A"),
              ("n1", RUN + 9 * DAY, "v5", "B"), ("n1", RUN, "v6", None), ("n1", RUN, "v7", ""), ("n1", RUN, "v8", "C"), ("n1", RUN, "v9", "a")]
    known = payloads.known_subscribers(spark.createDataFrame(looked_up, CHANNEL_RESPONSES))
    rows = spark.createDataFrame(videos, "niche string, run_at timestamp, video_id string, channel_id string")
    got = {r.video_id: (r.subscriber_count, r.day) for r in
           history.subscribers_as_of_run(rows, known).withColumn("day", F.date_diff("known_at", F.lit(RUN))).collect()}
    assert got == {"v1": (100, 0), "v2": (None, None), "v3": (100, 0), "v4": (120, 3), "v5": (0, 0), "v6": (None, None), "v7": (None, None),
                   "v8": (None, None), "v9": (7, 0)}


def search(number, minutes, videos, status=200):
    body = json.dumps({"items": [{"id": {"videoId": v}} for v in videos]})
    return (number, "n1", RUN, 1, "kw", 1, RUN + minutes * MINUTE, status, body)


def details(seq, minutes, videos, cut=0):
    body = json.dumps({"items": [{"id": v} for v in videos]})
    return (seq, "n1", RUN, RUN + minutes * MINUTE, body[:len(body) - cut])


def test_details_that_come_late_or_never(spark):
    work = tempfile.mkdtemp(prefix="run-")
    place = {kind: os.path.join(work, kind) for kind in ("searches", "lookups")}

    def arrive(kind, name, rows):
        schema = SEARCH_RESPONSES if kind == "searches" else VIDEO_RESPONSES
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(place[kind], name))

    def overdue_now():
        overdue.watch_details_stream(spark, f"{place['searches']}/*/*.parquet", f"{place['lookups']}/*/*.parquet", f"{work}/times", f"{work}/checkpoint", max_files=1)
        return {r.video_id: r.late for r in overdue.read_overdue(spark, f"{work}/times").withColumn(
            "late", (F.unix_seconds("details_at") - F.unix_seconds("found_at")) / 60).collect()}

    arrive("searches", "1", [search(1, 0, ["early", "exact", "late", "never", "cut"]), search(2, 0, ["failed"], status=500)])
    arrive("lookups", "1", [details(1, -5, ["early"]), details(2, 60, ["exact"])])
    assert overdue_now() == {}
    arrive("lookups", "2", [details(3, 61, ["late"]), details(4, 30, ["cut"], cut=1)])
    assert overdue_now() == {"late": 61, "never": None, "cut": None}
    # A lookup in time that arrives after the others takes its video off the list; repeats change nothing.
    arrive("lookups", "3", [details(5, 20, ["never"]), details(3, 61, ["late"])])
    arrive("searches", "2", [search(1, 0, ["early", "exact", "late", "never", "cut"]), search(3, -1, ["exact"]), search(4, 200, ["new"])])
    assert overdue_now() == {"late": 61, "exact": 61, "cut": None}
    assert overdue_now() == {"late": 61, "exact": 61, "cut": None}


def _rows(df):
    return sorted(str(r) for r in df.collect())


def test_a_stop_leaves_a_complete_version(spark, monkeypatch):
    root, store = data_dir("odd"), os.path.join(tempfile.mkdtemp(prefix="run-"), "current-store")
    assert versions.current_folder(spark, root, store) == root
    path_of = versions.table_path
    for stop_at in range(1, 4):
        def stopped(folder, name):
            if name == versions.GROWING[stop_at]:
                raise RuntimeError("stopped")
            return path_of(folder, name)
        monkeypatch.setattr(versions, "table_path", stopped)
        with pytest.raises(RuntimeError):
            versions.compact(spark, root, store)
        assert versions.current_folder(spark, root, store) == root
    monkeypatch.setattr(versions, "table_path", path_of)
    first = versions.compact(spark, root, store)
    assert versions.current_folder(spark, root, store) == first
    for job in (collection.collect_raw_videos, history_plans.late_arrivals, analysis.coerce_counts):
        assert _rows(job(spark, root)) == _rows(job(spark, first))
    second = versions.compact(spark, root, store)
    assert _rows(versions.rows_per_run(spark, first, "n")) == _rows(versions.rows_per_run(spark, second, "n"))
    third = versions.compact(spark, root, store)
    unused = versions.superseded_folders(spark, store)
    assert any(u.endswith(first.rsplit("/", 1)[1]) for u in unused) and len(unused) == 4 and not {second, third} & set(unused)


def test_ranks_of_several_values_equal_single_ranks(spark):
    rows = [("a" if i % 5 else None, i, i * 7 % 11 if i % 9 else None, (i * 5 % 13) / 4 if i % 7 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, id long, v long, w double")
    one = rank_desc(rank_desc(df, ["g"], "v", "rv"), ["g"], "w", "rw")
    assert _rows(ranks_desc(df, ["g"], {"v": "rv", "w": "rw"})) == _rows(one)
    assert _rows(ranks_desc(df, [], {"w": "rw"})) == _rows(rank_desc(df, [], "w", "rw"))


def test_views_gained_are_spread_over_days(spark):
    noon = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)
    rows = [("n", noon, "a", 100), ("n", noon + 2 * DAY, "a", 140), ("n", noon + DAY, "a", 0), ("n", noon + 2.5 * DAY, "a", 130),
            ("n", noon, "once", 7), ("m", noon, "a", 5), ("m", noon + DAY / 4, "a", 6)]
    found = history.daily_view_gains(spark.createDataFrame(rows, "niche string, run_at timestamp, video_id string, view_count long"))
    got = {(r.niche, r.day.day): (round(r.views_gained, 9), r.videos) for r in found.collect()}
    assert got == {("n", 1): (10, 1), ("n", 2): (20, 1), ("n", 3): (0, 1), ("m", 1): (1, 1)}
