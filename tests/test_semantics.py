"""Edge cases of the report semantics, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from trendlens.functions.numbers import compact_count, round_exact
from trendlens.functions.text import age_label, shorten_trimmed, title_words
from trendlens.functions.time import age_days, parse_iso_instant
from trendlens.operators import aggregates as agg
from trendlens.operators import metrics, reports
from trendlens.operators.current import current_snapshots
from trendlens.operators.recommend import content_recommendations
from tests.helpers import RUN, snapshot_row, snapshots


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("x")).first().x


def analyzed(spark, rows):
    return metrics.analyzed_rows(snapshots(spark, rows))


def test_engagement_rate_and_velocity(spark):
    rows = [snapshot_row("a", views="1000", likes="40", comments="5"),
            snapshot_row("b", views="800", likes="1", comments="0"),
            snapshot_row("c", views="0", likes="3"),
            snapshot_row("d", views="5", likes="0", age="2.0"),
            snapshot_row("e", views="7", likes="0", age="2.0")]
    got = {r.video_id: r for r in analyzed(spark, rows).collect()}
    assert got["a"].engagement_rate == 4.5
    assert got["b"].engagement_rate == 0.12
    assert got["c"].engagement_rate == 0.0
    assert (got["d"].views_per_day, got["e"].views_per_day) == (2, 4)


def test_exact_value_rounding(spark):
    assert one(spark, round_exact(F.col("v"), 2), 2.675, "v double") == 2.67
    assert one(spark, round_exact(F.col("v"), 2), 0.125, "v double") == 0.12


def test_coercion_defaults(spark):
    rows = [snapshot_row("a", views="12.7", likes="x", age=""),
            snapshot_row("b", views=" 1e3", likes="NaN", comments="-3", age="NaN", subscribers="n/a"),
            snapshot_row("c", views=None, likes="3.6e+05", age="-3")]
    c = {r.video_id: r for r in metrics.coerce_counts(current_snapshots(snapshots(spark, rows))).collect()}
    assert (c["a"].view_count, c["a"].like_count, c["a"].days_since_published) == (12, 0, 1.0)
    assert (c["b"].view_count, c["b"].like_count, c["b"].comment_count, c["b"].subscriber_count) == (1000, 0, -3, 0)
    assert c["b"].days_since_published == 1.0
    assert (c["c"].view_count, c["c"].like_count, c["c"].days_since_published) == (0, 360000, -3.0)


def test_bad_age_gives_null_velocity(spark):
    rows = [snapshot_row("a", views="100", age="0.0")]
    assert analyzed(spark, rows).first().views_per_day is None


def test_current_row_latest_load_then_greatest_text(spark):
    t0 = RUN + dt.timedelta(minutes=1)
    rows = [snapshot_row("a", views="1", loaded_at=t0),
            snapshot_row("a", views="2", loaded_at=t0 + dt.timedelta(hours=30)),
            snapshot_row("b", title=None, views="5", loaded_at=t0),
            snapshot_row("b", title="z", views="4", loaded_at=t0),
            snapshot_row("b", title="z", views="4", loaded_at=t0)]
    cur = {r.video_id: r for r in current_snapshots(snapshots(spark, rows)).collect()}
    assert cur["a"].view_count == "2"
    assert (cur["b"].title, cur["b"].view_count) == ("z", "4")
    assert current_snapshots(snapshots(spark, rows)).count() == 2


def test_ages_from_publish_text(spark):
    run = dt.datetime(2026, 9, 1, 0, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(run, "2026-08-31T00:00:00Z"), (run, "2026-08-31T05:30:00+05:30"), (run, "2026-08-31T00:00:00"),
         (run, "2026-09-05T00:00:00Z"), (run, ""), (run, "junk"), (run, None)],
        "run_at timestamp, p string")
    got = [r.a for r in df.select(age_days(F.col("run_at"), parse_iso_instant(F.col("p"))).alias("a")).collect()]
    assert got == [1.0, 1.0, 1.0, 0.1, 0.0, 0.0, 0.0]


def test_title_tokens(spark):
    words = one(spark, title_words(F.col("t")), "The AI agents: gpt4, GPT-4o, don't, café foo_bar", "t string")
    assert words == ["the", "agents", "gpt", "don"]
    assert one(spark, title_words(F.col("t")), None, "t string") == []


def test_trending_keywords_drop_stop_words_and_order_ties(spark):
    rows = [snapshot_row("a", title="zeta alpha the", views="10"), snapshot_row("b", title="alpha zeta", views="20")]
    stops = spark.createDataFrame([("the",)], "word string")
    kw = agg.trending_keywords(analyzed(spark, rows), stops).orderBy("pos").collect()
    assert [(r.word, r["count"]) for r in kw] == [("alpha", 2), ("zeta", 2)]


def test_recency_and_weeks(spark):
    rows = [snapshot_row(str(i), age=a) for i, a in enumerate(["7.0", "7.1", "30.0", "90.0", "90.1", "6.9"])]
    rows_a = analyzed(spark, rows)
    r = agg.recency_segments(rows_a).first()
    assert (r.last_7_days, r.last_30_days, r.last_90_days) == (2, 4, 5)
    weeks = {w.week_bucket: (w.label, w.upload_count) for w in agg.upload_trend(rows_a).collect()}
    assert weeks == {0: ("This week", 1), 1: ("1w ago", 2), 4: ("4w ago", 1), 12: ("12w ago", 1)}


def test_median_and_views_floor(spark):
    rows = [snapshot_row("a", views="1"), snapshot_row("b", views="2")]
    assert agg.summary_stats(analyzed(spark, rows)).first().median_views == 1
    rows = [snapshot_row("a", views="999", likes="500"), snapshot_row("b", views="1000", likes="1")]
    top = agg.top_videos_by_engagement(analyzed(spark, rows)).collect()
    assert [r.video_id for r in top] == ["b"]


def test_namesake_channels_merge(spark):
    rows = [snapshot_row("a", channel_id="c1", channel_title="Same", views="10", subscribers="1"),
            snapshot_row("b", channel_id="c2", channel_title="Same", views="30", subscribers="2"),
            snapshot_row("c", channel_id="c3", channel_title="", views="99")]
    board = agg.channel_leaderboard(analyzed(spark, rows)).collect()
    assert [(r.channel_title, r.total_views, r.video_count, r.subscriber_count) for r in board] == [("Same", 40, 2, 2)]


def test_tutorial_rule_needs_five_and_a_rest(spark):
    stops = spark.createDataFrame([("the",)], "word string")
    four = [snapshot_row(str(i), title="how to bake", likes="100") for i in range(4)] + \
           [snapshot_row("x", title="plain", likes="1")]
    rules = [r.rule for r in content_recommendations(analyzed(spark, four), stops).collect()]
    assert "tutorial" not in rules and rules[0] == "keywords"
    only = [snapshot_row(str(i), title="step guide", likes="100") for i in range(6)]
    rules = [r.rule for r in content_recommendations(analyzed(spark, only), stops).collect()]
    assert "tutorial" not in rules
    five = [snapshot_row(str(i), title="Tutorial: bread", likes="100") for i in range(5)] + \
           [snapshot_row("x", title="plain", likes="1")]
    recs = content_recommendations(analyzed(spark, five), stops).orderBy("pos").collect()
    assert recs[0].rule == "tutorial"
    assert recs[0].message.startswith("Tutorial/how-to videos get ") and "× higher engagement" in recs[0].message


def test_outlier_rule_silent_when_rates_equal(spark):
    stops = spark.createDataFrame([("the",)], "word string")
    rows = [snapshot_row(str(i), likes="10") for i in range(6)]
    rules = [r.rule for r in content_recommendations(analyzed(spark, rows), stops).collect()]
    assert "outlier" not in rules and "top_channel" in rules


def test_labels(spark):
    counts = [999, 2500, 999_500, 1_250_000]
    df = spark.createDataFrame([(c,) for c in counts], "n long")
    assert [r.x for r in df.select(compact_count(F.col("n")).alias("x")).collect()] == ["999", "2K", "1000K", "1.2M"]
    ages = spark.createDataFrame([(a,) for a in [0.9, 1.9, 29.9, 30.0]], "a double")
    assert [r.x for r in ages.select(age_label(F.col("a")).alias("x")).collect()] == \
        ["today", "yesterday", "29d ago", "4w ago"]
    long_title = "x" * 44 + "  yz"
    assert one(spark, shorten_trimmed(F.col("t"), 45), long_title, "t string") == "x" * 44 + "…"


def test_news_items(spark):
    # Briefing text made up for the test.
    text = "Intro line\r\n• **Head** - Body text\n\n  • **Indented**: kept\n• One. Two.\n• Plain"
    df = spark.createDataFrame([("r1", "n", dt.date(2026, 9, 1), text), ("r2", "n", dt.date(2026, 9, 1), "  \n "),
                                ("r3", "n", dt.date(2026, 9, 1), "First. Second\nThird")],
                               "report_id string, niche string, report_date date, text string")
    got = [(r.report_id, r.pos, r.headline, r.body) for r in reports.news_items(df).orderBy("report_id", "pos").collect()]
    assert got == [("r1", 1, "Head", "Body text"), ("r1", 2, "• **Indented**: kept", ""),
                   ("r1", 3, "One.", "Two."), ("r1", 4, "Plain", ""),
                   ("r3", 1, "First.", "Second"), ("r3", 2, "Third", "")]
