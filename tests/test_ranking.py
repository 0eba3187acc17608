"""Ranks, top-k and exact quantiles against brute-force answers on small built rows."""

import random

from pyspark.sql import functions as F

from trendlens.operators.quantiles import exact_quantile
from trendlens.operators.ranking import rank_desc, top_k


def brute_rank(values):
    non_null = [v for v in values if v is not None]
    return [1 + sum(1 for w in non_null if w > v) if v is not None else 1 + len(non_null) for v in values]


def test_rank_ties_and_nulls(spark):
    rows = [("a", i, v) for i, v in enumerate([9, 5, 5, 1, None])] + [("b", 10, 3)]
    df = spark.createDataFrame(rows, "g string, id int, v long")
    got = {r.id: r.r for r in rank_desc(df, ["g"], "v", "r").collect()}
    assert [got[i] for i in range(5)] == [1, 2, 2, 4, 5]
    assert got[10] == 1


def test_rank_of_a_group_spread_over_tasks(spark):
    rnd = random.Random(7)
    # One big group spread over several range slices, plus small ones.
    rows = [("hot", i, rnd.choice([None] + list(range(60)))) for i in range(3000)]
    rows += [(f"g{k}", 10_000 + k * 10 + j, rnd.randint(0, 5)) for k in range(20) for j in range(5)]
    df = spark.createDataFrame(rows, "g string, id int, v long").repartition(5)
    got = {r.id: r.r for r in rank_desc(df, ["g"], "v", "r").collect()}
    by_group = {}
    for g, i, v in rows:
        by_group.setdefault(g, []).append((i, v))
    for g, items in by_group.items():
        expect = brute_rank([v for _, v in items])
        assert [got[i] for i, _ in items] == expect


def test_top_k_per_group(spark):
    rows = [("a", "x3", 5), ("a", "x1", 5), ("a", "x2", 9), ("b", "y", 1)]
    df = spark.createDataFrame(rows, "g string, id string, v long")
    out = top_k(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2).orderBy("g", "pos").collect()
    assert [(r.g, r.pos, r.id) for r in out] == [("a", 1, "x2"), ("a", 2, "x1"), ("b", 1, "y")]


def brute_quantile(values, q):
    xs = sorted(values)
    h = q * (len(xs) - 1)
    lo, hi = int(h // 1), -int(-h // 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_exact_quantile_matches_formula(spark):
    rnd = random.Random(3)
    rows = [("g1", float(rnd.randint(0, 900)) / 100) for _ in range(257)] + [("g2", 1.0), ("g2", 2.0)]
    rows += [("g3", 4.5)] * 5
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.9):
        got = {r.g: r.p for r in exact_quantile(df, ["g"], "v", q, "p").collect()}
        for g in ("g1", "g2", "g3"):
            assert abs(got[g] - brute_quantile([v for k, v in rows if k == g], q)) < 1e-12


def test_spread_quantile_equals_window_quantile(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.randint(0, 5000)) for _ in range(4000)] + [("small", 3), ("small", 8)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(4)
    for q in (0.5, 0.9):
        a = {r.g: r.p for r in exact_quantile(df, ["g"], "v", q, "p").collect()}
        b = {r.g: r.p for r in exact_quantile(df, ["g"], "v", q, "p", spread=True).collect()}
        assert a == b
        assert abs(a["hot"] - brute_quantile([v for g, v in rows if g == "hot"], q)) < 1e-9


def test_outlier_rule_matches_quantile_definition(spark):
    from tests.helpers import snapshot_row, snapshots
    from trendlens.operators import aggregates as agg
    from trendlens.operators.metrics import metric_rows
    rnd = random.Random(5)
    rows = []
    for run in range(40):
        n = rnd.randint(1, 25)
        top = rnd.choice([3, 5, 9])
        for i in range(n):
            likes = str(top if rnd.random() < 0.3 else rnd.randint(0, top))
            rows.append(snapshot_row(f"v{run}_{i}", likes=likes, views="100", niche=f"n{run}"))
    df = metric_rows(snapshots(spark, rows))
    fast = {r.niche: (r.video_id, r.engagement_rate) for r in agg.engagement_outlier(df).collect()}
    above = agg.above_p90_engagement(df).collect()
    slow = {}
    for r in above:
        best = slow.get(r.niche)
        if best is None or (-r.engagement_rate, r.video_id) < (-best[1], best[0]):
            slow[r.niche] = (r.video_id, r.engagement_rate)
    assert fast == slow
