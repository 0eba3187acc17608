"""Cases at the edge of a rule, with results worked out by hand."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import RUN, snapshot_row, snapshots
from trendlens.operators import aggregates, collect, compare, metrics, quality
from trendlens.operators.components import connected_components
from trendlens.plans import collection
from trendlens.functions.numbers import shortest_decimal
from trendlens.sources.payloads import complete_object
from trendlens.sources.store import read_runs, write_runs


def test_lift_is_null_without_other_titles(spark):
    rows = metrics.metric_rows(snapshots(spark, [snapshot_row("a", title="guide one"), snapshot_row("b", title="guide two")]))
    row = aggregates.tutorial_lift(rows).first()
    assert (row.tutorial_avg, row.other_avg, row.lift, row.fires) == (1.0, None, None, False)
    keywords = spark.createDataFrame([("n1", RUN, 1, "guide"), ("n1", RUN, 2, "one")], "niche string, run_at timestamp, pos int, word string")
    lifts = {r.word: (r.avg_with, r.avg_without, r.lift) for r in compare.keyword_lift(rows, keywords).collect()}
    assert lifts == {"guide": (1.0, None, None), "one": (1.0, 1.0, 1.0)}


def test_cutoff_is_ninety_times_24_hours_across_a_clock_change(spark):
    run = dt.datetime(2026, 12, 1, 14, tzinfo=dt.timezone.utc)
    stamp = lambda seconds: (run - dt.timedelta(days=90, seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = snapshots(spark, [snapshot_row(str(s), run_at=run, published=stamp(s)) for s in (-1, 0, 1, 1800)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {r.video_id for r in collect.published_within(rows).collect()} == {"-1", "0"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(150)] + [(900, 900), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(151)} | {900: 900}


def test_large_run_is_written_by_several_tasks_and_keeps_a_numeric_niche(spark):
    out = tempfile.mkdtemp(prefix="run-")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would merge so little data into one task
    spark.conf.set(merging, "false")
    try:
        write_runs(snapshots(spark, [snapshot_row(f"v{i:05}", niche="2024") for i in range(5000)]), out)
    finally:
        spark.conf.unset(merging)
    files = [f for _, _, names in os.walk(out) for f in names if f.endswith(".parquet")]
    back = read_runs(spark, out)
    assert len(files) > 1 and back.count() == 5000
    assert back.select("niche").distinct().collect() == [("2024",)]


def test_count_with_a_line_end_is_reported(spark):
    found = quality.invalid_cells(snapshots(spark, [snapshot_row("a", views="12\n")])).collect()
    assert [(r.column_name, r.value) for r in found] == [("view_count", "12\n")]


def test_nothing_to_quarantine_gives_no_rows(spark, monkeypatch):
    read = collection.read_table
    monkeypatch.setattr(collection, "read_table", lambda s, root, name: read(s, root, name).limit(0))
    assert collection.quarantine_bad_payloads(spark, data_dir("sf0.001")).count() == 0


def test_only_one_complete_object_is_a_payload(spark):
    # Made-up response bodies, most of them damaged on purpose.
    bodies = {'{"items": []}': True, ' {"a": {"b": [1]}}\n': True, '{"a": 1}{"b": 2}': False, '{"a": 1} junk }': False,
              '{"a": 1},{"b": 2}': False, '{"a": 1}] }': False, '{"a": [1': False, "[1]": False, "": False, None: False}
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", complete_object(F.col("body")).alias("ok"))
    assert {r.body: r.ok for r in got.collect()} == bodies


def test_large_rates_are_written_without_an_exponent(spark):
    rates = {12345678.9: "12345678.9", 20000000.0: "20000000.0", 4.5: "4.5", 0.12: "0.12", 12.0: "12.0", 12345678.12: "12345678.12"}
    got = spark.createDataFrame([(r,) for r in rates], "rate double").select("rate", shortest_decimal(F.col("rate")).alias("text"))
    assert {r.rate: r.text for r in got.collect()} == rates
