"""Analyzing ordinary report files, forecasting views and title themes, on small made-up rows."""

import csv
import datetime as dt
import math
import os
import tempfile

import pytest

from tests.helpers import RUN, snapshot_row, snapshots
from trendlens.operators.forecast import forecast_video_views
from trendlens.operators.metrics import metric_rows
from trendlens.plans.files import analyze_report_file

HEADER = ["view_count", "notes", "title", "video_id", "like_count", "comment_count", "days_since_published", "channel_id",
          "channel_title", "published_at", "thumbnail_url", "subscriber_count", "search_keyword"]


def write_report(rows, header=HEADER):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "report.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return path


def test_report_file_columns_go_by_name_and_ranks_span_the_file(spark):
    path = write_report([
        ["1000", "x", ' He said "hi",\r\nthen left ', "a", "10", "10", "3.0", "c", "NaN", "", "", "7.9", "null"],
        ["n/a", "", "", "b", "5", "", "0.0", "c", "NA", "", "", "", ""],
        ["3000", "", "plain", "c", "30", "0", "", "c", "é", "", "", "", "kw"]])
    rows = {r["video_id"]: r for r in analyze_report_file(spark, path).collect()}
    assert rows["a"].title == ' He said "hi",\r\nthen left '
    assert (rows["a"].channel_title, rows["a"].search_keyword, rows["a"].published_at) == ("NaN", "null", None)
    assert (rows["b"].title, rows["b"].view_count, rows["b"].views_per_day) == (None, 0, None)
    figures = {k: (r.engagement_rate, r.views_per_day, r.rank_by_views, r.rank_by_engagement, r.rank_by_growth) for k, r in rows.items()}
    assert figures == {"a": (2.0, 333, 2, 1, 2), "b": (0.0, None, 3, 3, 3), "c": (1.0, 3000, 1, 2, 1)}
    assert "notes" not in rows["a"].asDict()


def test_missing_empty_and_incomplete_report_files_fail(spark):
    with pytest.raises(FileNotFoundError):
        analyze_report_file(spark, "/nowhere/report.csv")
    with pytest.raises(ValueError, match="no rows"):
        analyze_report_file(spark, write_report([]))
    with pytest.raises(ValueError, match="no column title"):
        analyze_report_file(spark, write_report([], [c for c in HEADER if c != "title"]))


def growing_video(video, published, days, size=1000, **more):
    """A video whose views are ``size`` times the square root of its age in days."""
    out = []
    for day in days:
        run = RUN + dt.timedelta(days=day)
        age = (run - published).total_seconds() / 86400
        out.append(snapshot_row(video, views=str(round(size * math.sqrt(age))), run_at=run, published=published.isoformat(), **more))
    return out


def test_forecast_follows_growth_and_ignores_what_came_later(spark):
    born = RUN - dt.timedelta(days=4)
    rows = growing_video("a", born, [0, 5, 12, 45]) + growing_video("b", born, [0, 12, 20, 60], size=50_000)
    # A video with no usable date keeps its last count; one seen once has no forecast.
    rows += [snapshot_row("c", views=v, published="soon", run_at=RUN + dt.timedelta(days=d)) for v, d in (("70", 40), ("90", 50))]
    rows += [snapshot_row("d", run_at=RUN + dt.timedelta(days=55))]
    got = {r.video_id: r for r in forecast_video_views(metric_rows(snapshots(spark, rows))).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"].prev_run_at.day == (RUN + dt.timedelta(days=12)).day and got["a"].prev_views == 4000
    assert got["a"].predicted_views == pytest.approx(7000, rel=0.02)
    assert got["b"].predicted_views == pytest.approx(400_000, rel=0.02)
    assert got["c"].predicted_views == 70.0
    changed = [r[:6] + ("1",) + r[7:] if r[0] == "a" and r[13] == RUN + dt.timedelta(days=45) else r for r in rows]
    again = {r.video_id: r.predicted_views for r in forecast_video_views(metric_rows(snapshots(spark, changed))).collect()}
    assert again == {k: r.predicted_views for k, r in got.items()}


def test_forecast_without_rows(spark):
    assert forecast_video_views(metric_rows(snapshots(spark, []))).collect() == []
