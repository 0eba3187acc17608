"""Publishing habits, breakout videos, briefing checks and search recall, with results worked out by hand."""

import datetime as dt

from trendlens.operators import collect, publishing
from trendlens.operators.briefings import briefing_check
from trendlens.operators.current import current_snapshots
from trendlens.operators.metrics import metric_rows, newest_metric_rows
from trendlens.plans.reports import group_rows
from tests.helpers import RUN, snapshot_row, snapshots


def test_upload_cadence_takes_the_median_gap_between_publish_times(spark):
    days = {"a": "01T00:00:00Z", "b": "02T00:00:00Z", "c": "06T00:00:00Z"}
    rows = [snapshot_row(v, published=f"2026-08-{d}") for v, d in days.items()]
    rows += [snapshot_row("a", published="2026-08-01T00:00:00Z", run_at=RUN - dt.timedelta(days=1)),
             snapshot_row("old", published="2026-05-01T00:00:00Z", run_at=RUN - dt.timedelta(days=91)),
             snapshot_row("twin1", channel_id="UCt"), snapshot_row("twin2", channel_id="UCt"),
             snapshot_row("alone", channel_id="UCa"), snapshot_row("bad", published="soon"), snapshot_row("none", channel_id="")]
    got = {r.channel_id: r for r in publishing.upload_cadence(snapshots(spark, rows)).collect()}
    assert set(got) == {"UCx", "UCt", "UCa"}
    assert (got["UCx"].videos, got["UCx"].median_gap_days) == (3, 2.5)
    assert got["UCt"].median_gap_days == 0.0 and got["UCa"].median_gap_days is None


def test_breakout_videos_compare_with_the_other_videos_of_the_channel(spark):
    per_day = {"x": [10, 20, 90], "pair": [4, 8], "one": [7], "ties": [5, 5, 5, 9], "unknown": [1, 2, None], "zero": [0, 0, 6]}
    rows = [("n", f"{c}{i}", c, v) for c, values in per_day.items() for i, v in enumerate(values)] + [("n", "lost", "", 3)]
    table = spark.createDataFrame(rows, "niche string, video_id string, channel_id string, views_per_day bigint")
    got = {r.video_id: (r.other_videos, r.usual_views_per_day, r.times_usual) for r in publishing.breakout_videos(table).collect()}
    assert len(got) == 16
    assert got["x2"] == (2, 15.0, 6.0) and got["x0"] == (2, 55.0, 10 / 55) and got["x1"] == (2, 50.0, 0.4)
    assert got["pair0"] == (1, 8.0, 0.5) and got["one0"] == (0, None, None)
    assert got["ties3"] == (3, 5.0, 1.8) and got["ties0"] == (3, 5.0, 1.0)
    assert got["unknown2"] == (2, 1.5, None) and got["unknown0"] == (1, 2.0, 0.5) and got["zero2"] == (2, 0.0, None)


def test_publish_times_are_utc_weekdays_and_hours(spark):
    rows = [snapshot_row("a", published="2026-08-03T01:00:00+05:30", views="100", age="10"),
            snapshot_row("b", published="2026-08-02T19:59:59Z", views="300", age="10"),
            snapshot_row("c", published="2026-08-03T00:00:00Z", age="0.0"), snapshot_row("d", published="")]
    got = {(r.weekday, r.hour): r for r in publishing.publish_time_performance(newest_metric_rows(snapshots(spark, rows))).collect()}
    assert set(got) == {(7, 19), (1, 0)}
    assert (got[7, 19].videos, got[7, 19].median_views_per_day, got[7, 19].avg_engagement) == (2, 20.0, 6.66)
    assert got[1, 0].median_views_per_day is None


def test_briefings_need_five_to_seven_bullets_and_name_missing_words(spark):
    # Made-up briefings.
    day = dt.date(2026, 9, 1)
    good = "\r\n".join(["• Coffee GRINDERS sell"] + ["  • more"] * 4) + "\n\n"
    texts = [("good", "n", day, good), ("lead", "n", day, "News:\n" + good), ("null", "n", day, None), ("other", "m", day, "• latte")]
    summaries = spark.createDataFrame(texts, "report_id string, niche string, report_date date, text string")
    words = spark.createDataFrame([("n", day, 2, "coffee"), ("n", day, 1, "grinder"), ("n", day, 3, "latte")],
                                  "niche string, report_date date, pos int, word string")
    got = {r.report_id: tuple(r[3:]) for r in briefing_check(summaries, words).collect()}
    assert got == {"good": (5, 0, True, 3, ["grinder", "latte"]), "lead": (5, 1, False, 3, ["grinder", "latte"]),
                   "null": (0, 0, False, 3, ["grinder", "coffee", "latte"]), "other": (1, 0, False, 0, [])}


def test_search_recall_counts_stored_matching_and_found_hits(spark):
    rows = [snapshot_row("hit", title="Best Coffee, brewed"), snapshot_row("old", title="best coffee", published="2025-01-01T00:00:00Z"),
            snapshot_row("off", title="tea"), snapshot_row("untitled", title=None)]
    hits = spark.createDataFrame([("n1", RUN, 1, "best coffee", v) for v in ["hit", "hit", "old", "off", "untitled", "gone"]],
                                 "niche string, run_at timestamp, keyword_pos int, keyword string, video_id string")
    terms = spark.createDataFrame([("n1", 1, "best coffee")], "niche string, keyword_pos int, keyword string")
    (got,) = collect.search_recall(hits, current_snapshots(snapshots(spark, rows)), terms).collect()
    assert tuple(got[4:]) == (5, 4, 1, 1, 0.2)


def test_groups_hold_each_video_once_from_its_newest_run(spark):
    earlier = RUN - dt.timedelta(days=1)
    rows = [snapshot_row("a", views="1", run_at=earlier), snapshot_row("a", views="2"), snapshot_row("a", views="3", niche="n2"),
            snapshot_row("b", views="4", run_at=earlier)]
    got = {(r.niche, r.video_id): r.view_count for r in group_rows(metric_rows(snapshots(spark, rows))).collect()}
    assert got == {("all:", "a"): 2, ("all:", "b"): 4, ("niche:n1", "a"): 2, ("niche:n1", "b"): 4, ("niche:n2", "a"): 3,
                   ("day:2026-09-01", "a"): 2, ("day:2026-08-31", "a"): 1, ("day:2026-08-31", "b"): 4}
