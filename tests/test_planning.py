"""Refetch plans, phrase order and word sets against plain step-by-step versions.  All titles and payloads are made up."""

import collections
import datetime as dt
import itertools
import json
import random

import pytest

from trendlens.operators.phrases import order_by_new_videos
from trendlens.operators.refetch import missing_lookups, spread_over_days
from trendlens.plans import collection
from trendlens.sources.payloads import accepted_searches
from trendlens.schemas import SEARCH_RESPONSES
from trendlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import RUN


def greedy(finds):
    """Phrases of one niche with what they find and add, placed one by one."""
    left, seen, out = dict(finds), set(), []
    while left:
        best = min(left, key=lambda k: (-len(left[k] - seen), k))
        out.append((best, len(left[best]), len(left[best] - seen)))
        seen |= left.pop(best)
    return out


def phrase_rows(spark, finds):
    phrases = [(n, k) for n in finds for k in finds[n] for _ in range(2)]
    hits = [(n, k, v) for n in finds for k in finds[n] for v in finds[n][k]]
    hits = spark.createDataFrame(hits + hits[:3], "niche string, keyword string, video_id string")
    found = collections.defaultdict(list)
    for r in order_by_new_videos(spark.createDataFrame(phrases, "niche string, keyword string"), hits).orderBy("niche", "pos").collect():
        found[r.niche].append(r)
        assert r.pos == len(found[r.niche])
    return found


def test_phrases_by_the_videos_they_add(spark):
    chance = random.Random(5)
    finds = {"n": {"A": set("12345"), "B": set("3456"), "C": set("78")}, "none": {"y": set(), "x": set()},
             "ties": {"b": set("12"), "a": set("12"), "B": set("34"), "é": set("5"), "z": set("5")},
             "many": {f"k{i}": {str(chance.randrange(40)) for _ in range(chance.randrange(15))} for i in range(9)}}
    found = phrase_rows(spark, finds)
    assert [(r.keyword, r.new_videos) for r in found["n"]] == [("A", 5), ("C", 2), ("B", 1)]
    for niche, phrases in finds.items():
        assert [(r.keyword, r.videos, r.new_videos) for r in found[niche]] == greedy(phrases)
        total = len(set().union(*phrases.values()))
        so_far = itertools.accumulate(r.new_videos for r in found[niche])
        assert [r.covered for r in found[niche]] == [n / total if total else None for n in so_far]


def test_phrases_without_any_hit(spark):
    assert [(r.keyword, r.new_videos) for r in phrase_rows(spark, {"n": {"b": set(), "a": set()}})["n"]] == [("a", 0), ("b", 0)]


def test_accepted_pages(spark):
    pages = ['{"items": []}', '{"items": null}', "{}", '{"items": [', None, '{"items": [{"id": {}}]}']
    rows = [(i, "n", RUN, 1, "k", 1, RUN, 200, body) for i, body in enumerate(pages)] + [(9, "n", RUN, 1, "k", 1, RUN, 500, pages[0])]
    assert {r.response_id for r in accepted_searches(spark.createDataFrame(rows, SEARCH_RESPONSES)).collect()} == {0, 5}


def test_lookups_hold_fifty_ids(spark):
    ids = [("n", RUN, "videos", f"v{i:04}") for i in range(120)] + [("n", RUN, "channels", "c")]
    found = missing_lookups(spark.createDataFrame(ids, "niche string, run_at timestamp, kind string, id string")).orderBy("kind", "pos").collect()
    assert [(r.kind, r.pos, len(r.ids), r.units) for r in found] == [("channels", 1, 1, 1), ("videos", 1, 50, 1), ("videos", 2, 50, 1), ("videos", 3, 20, 1)]
    assert [i for r in found for i in r.ids] == ["c"] + [i[3] for i in ids[:120]]


def check_days(plan):
    units, first, last = collections.Counter(), {}, {}
    for r in plan:
        units[r.day] += r.units
        first[r.run_at], last[r.run_at] = min(first.get(r.run_at, r.day), r.day), max(last.get(r.run_at, r.day), r.day)
    assert sorted(units) == list(range(1, len(units) + 1))
    assert max(units.values()) <= 10_000 and all(n >= 9_800 for d, n in units.items() if d < len(units))
    runs = sorted(first, reverse=True)
    assert all(last[newer] <= first[older] for newer, older in zip(runs, runs[1:]))


def test_days_are_full_and_newer_runs_first(spark):
    chance = random.Random(3)
    rows = [(f"n{i % 3}", RUN + dt.timedelta(hours=i % 40), "search" if units > 1 else "videos", i, "k", units)
            for i in range(3000) for units in [chance.choice([1, 1, 100])]]
    schema = "niche string, run_at timestamp, kind string, pos int, keyword string, units int"
    plan = spread_over_days(spark.createDataFrame(rows, schema)).collect()
    assert len(plan) == len(rows)
    check_days(plan)
    assert spread_over_days(spark.createDataFrame([], schema)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_asks_for_what_is_missing(spark, scale):
    root = data_dir(scale)
    plan = collection.refetch_plan(spark, root).collect()
    check_days(plan)
    runs, good = set(), set()
    for r in read_table(spark, root, "search_responses").collect():
        runs.add((r.niche, r.run_at))
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        if r.http_status == 200 and isinstance(body.get("items"), list):
            good.add((r.niche, r.run_at, r.keyword_pos, r.keyword))
    terms = {(r.niche, r.keyword_pos, r.keyword) for r in read_table(spark, root, "search_terms").collect()}
    wanted = {(n, at, pos, k) for n, at in runs for m, pos, k in terms if m == n} - good
    assert sorted((r.niche, r.run_at, r.pos, r.keyword) for r in plan if r.kind == "search") == sorted(wanted)
    key = lambda rows, name: {(r.niche, r.run_at, r[name]) for r in rows.collect() if (r.niche, r.run_at) in runs}
    for kind, name, asked, known in [("videos", "video_id", collection.dedupe_first_keyword, collection.flatten_video_details),
                                     ("channels", "channel_id", collection.distinct_channels, collection.flatten_channel_stats)]:
        missing = key(asked(spark, root), name) - key(known(spark, root), name)
        assert sorted((r.niche, r.run_at, i) for r in plan if r.kind == kind for i in r.ids) == sorted(missing)


def closed_sets(titles, rates, least):
    """Every set of words of any title, counted one by one; the largest of those in the same titles stays."""
    sets = {frozenset(c) for words in titles for n in range(1, len(words) + 1) for c in itertools.combinations(sorted(words), n)}
    largest = {}
    for s in sets:
        where = frozenset(i for i, words in enumerate(titles) if s <= words)
        if len(where) >= least:
            largest[where] = max(largest.get(where, s), s, key=len)
    out = {}
    for where, s in largest.items():
        inside, outside = ([rates[i] for i in range(len(titles)) if (i in where) == side] for side in (True, False))
        mean = lambda v: sum(v) / len(v) if v else None
        a, b = mean(inside), mean(outside)
        if len(s) > 1:
            out[" ".join(sorted(s))] = (len(where), a, b, None if b is None else a / max(b, 0.01))
    return out
