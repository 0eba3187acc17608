"""Round trips of awkward text, sketch error bounds, channel components and plan checks."""

import os
import tempfile

from pyspark.sql import functions as F

from trendlens.operators import sketches
from trendlens.operators.identity import channel_components
from trendlens.plans import analysis, files, history, reports
from trendlens.sources.files import read_run_csv, read_run_json, write_run_csv
from trendlens.sources.store import with_run_id
from tests.conftest import data_dir
from tests.helpers import snapshot_row, snapshots


def test_raw_csv_keeps_awkward_text(spark):
    awkward = ['comma, "quote" and\nnewline', "  padded  ", "carriage\rreturn", "emoji 🔥 é ﬁ", "NA", "null"]
    rows = [snapshot_row(f"v{i}", title=t, channel_title=t) for i, t in enumerate(awkward)]
    rows.append(snapshot_row("empty", title="", channel_title=None))
    df = snapshots(spark, rows)
    out = tempfile.mkdtemp(prefix="run-")
    write_run_csv(with_run_id(df).drop("run_at", "loaded_at"), out)
    from trendlens.plans.files import RAW_TEXT
    back = {r.video_id: r for r in read_run_csv(spark, out, RAW_TEXT).collect()}
    for i, t in enumerate(awkward):
        assert back[f"v{i}"].title == t and back[f"v{i}"].channel_title == t
    assert back["empty"].title in ("", None) and back["empty"].channel_title is None


def test_insights_json_round_trip_and_missing_location(spark):
    root = data_dir("odd")
    out = tempfile.mkdtemp(prefix="run-")
    docs = reports.insights_rows(spark, root)
    back = files.build_insights(spark, root, out=os.path.join(out, "docs"))
    cols = [c for c in back.columns if c != "generated_at"]
    assert sorted(map(str, docs.select(*cols).collect())) == sorted(map(str, back.select(*cols).collect()))
    empty = read_run_json(spark, os.path.join(out, "nothing-here"), docs.schema)
    assert empty.count() == 0


def test_distinct_sketches_within_bounds(spark):
    root = data_dir("sf0.01")
    rows = analysis.metric_rows(spark, root)
    exact = rows.where(F.col("channel_title") != "").groupBy("niche", "run_at") \
        .agg(F.count_distinct("channel_title").alias("n"))
    est = sketches.approx_distinct_channels(rows).join(exact, ["niche", "run_at"])
    for r in est.collect():
        assert (r.distinct_channels == r.n) if r.n < 100 else abs(r.distinct_channels - r.n) <= 0.05 * r.n
    snaps = analysis.snapshots(spark, root)
    exact_v = snaps.groupBy("niche").agg(F.count_distinct("video_id").alias("n"))
    for r in sketches.approx_distinct_videos(snaps).join(exact_v, "niche").collect():
        assert (r.distinct_videos == r.n) if r.n < 100 else abs(r.distinct_videos - r.n) <= 0.05 * r.n


def test_approx_quantiles_within_rank_bounds(spark):
    root = data_dir("sf0.01")
    rows = analysis.metric_rows(spark, root)
    values = {}
    for r in rows.select("niche", "run_at", "view_count", "engagement_rate").collect():
        values.setdefault((r.niche, r.run_at), []).append((r.view_count, r.engagement_rate))

    def within(sorted_vals, v, q):
        n = len(sorted_vals)
        positions = [i + 1 for i, x in enumerate(sorted_vals) if x == v]
        return positions and any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)

    for r in history.approx_median_views(spark, root).collect():
        views = sorted(v for v, _ in values[(r.niche, r.run_at)])
        assert within(views, r.median_views, 0.5) and within(views, r.p90_views, 0.9)
    for r in history.approx_engagement_p90(spark, root).collect():
        rates = sorted(e for _, e in values[(r.niche, r.run_at)])
        assert within(rates, r.p90, 0.9)


def _brute_components(pairs, ids):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in ids:
        find(("id", i))
    for i, t in pairs:
        parent[find(("id", i))] = find(("title", t))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        id_nodes = sorted(n[1] for n in members if n[0] == "id")
        for i in id_nodes:
            out[i] = (id_nodes[0], len(id_nodes), sum(1 for n in members if n[0] == "title"))
    return out


def test_channel_components_match_union_find(spark):
    rows = [snapshot_row("1", channel_id="c1", channel_title="A"), snapshot_row("2", channel_id="c2", channel_title="A"),
            snapshot_row("3", channel_id="c2", channel_title="B"), snapshot_row("4", channel_id="c3", channel_title="B"),
            snapshot_row("5", channel_id="c4", channel_title="C"), snapshot_row("6", channel_id="c5", channel_title=None),
            snapshot_row("7", channel_id="", channel_title="A"), snapshot_row("8", channel_id="c6", channel_title="D"),
            snapshot_row("9", channel_id="c7", channel_title="D"), snapshot_row("10", channel_id="c0", channel_title="D")]
    got = {r.channel_id: (r.component_id, r.ids_in_component, r.titles_in_component)
           for r in channel_components(snapshots(spark, rows)).collect()}
    pairs = [(r[2], r[3]) for r in rows if r[2] and r[3]]
    ids = [r[2] for r in rows if r[2]]
    assert got == _brute_components(pairs, ids)
    assert got["c3"] == ("c1", 3, 2)


def test_no_python_udfs_and_no_single_partition_windows(spark):
    root = data_dir("sf0.001")
    for job in (analysis.analyzed_videos, analysis.content_recommendations, reports.insights_rows):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan


def test_frequent_words_within_bounds(spark):
    from trendlens.operators import aggregates as agg
    root = data_dir("sf0.01")
    tokens = agg.title_tokens(analysis.metric_rows(spark, root), analysis.stop_words(spark, root))
    exact = {(r.niche, r.word): r.n for r in tokens.groupBy("niche", "word").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {r.niche: r.n for r in tokens.groupBy("niche").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = sketches.frequent_words(tokens).collect()
    returned = {(r.niche, r.word) for r in got}
    for r in got:
        assert abs(r["count"] - exact[(r.niche, r.word)]) <= 0.001 * totals[r.niche]
    for (niche, word), n in exact.items():
        if n > 0.05 * totals[niche]:
            assert (niche, word) in returned
    by_niche = {}
    for r in got:
        by_niche.setdefault(r.niche, []).append(r)
    for rows in by_niche.values():
        rows.sort(key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 20
        assert all((a["count"], b.word) >= (b["count"], a.word) for a, b in zip(rows, rows[1:]))
