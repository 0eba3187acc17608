"""Sudden changes in growth: planted ones are found, steady growth is left alone.  All view counts are made up."""

import datetime as dt
import math
import random

from trendlens.operators.jumps import FEW_VIEWS, SLACK, USUAL_POWER, USUAL_WEIGHT, WOBBLE, view_jumps
from tests.helpers import RUN

DAY = dt.timedelta(days=1)
SCHEMA = "niche string, run_at timestamp, video_id string, view_count long, published_at string"
BORN = (RUN - 5 * DAY).strftime("%Y-%m-%dT%H:%M:%SZ")


def series(name, views, published=BORN):
    return [("n", RUN + day * DAY, name, int(v), published) for day, v in views]


def found(spark, rows, **more):
    out = {}
    for r in view_jumps(spark.createDataFrame(rows, SCHEMA), **more).orderBy("video_id", "run_at").collect():
        out.setdefault(r.video_id, []).append(((r.run_at - RUN.replace(tzinfo=None)).days, (r.since - RUN.replace(tzinfo=None)).days, r.factor))
    return out


def test_planted_changes_are_found(spark):
    chance = random.Random(2)
    noisy = lambda v: v * math.exp(chance.gauss(0, 0.05))
    rows = []
    for i, power in enumerate([0.2, 0.5, 0.8] * 20):
        days = sorted(chance.sample(range(90), 20))
        rows += series(f"steady{i}", [(d, noisy(5000 * (d + 6) ** power)) for d in days], BORN if i % 4 else "")
    usual = lambda d: 5000 * (d + 6) ** 0.5
    rows += series("takes off", [(d, noisy(usual(d) * (1 if d <= 40 else 1.2 ** (d - 40)))) for d in range(0, 46)])
    rows += series("loses views", [(d, noisy(usual(d) * (1 if d < 50 else 0.4))) for d in range(0, 60, 2)])
    rows += series("failed count", [(d, 0 if d == 30 else usual(d)) for d in range(0, 60, 3)])
    rows += series("once", [(3, 10)]) + series("never", [(3, 0), (4, 0)]) + series("hardly seen", [(3, 1), (5, 2), (9, 4)])
    got = found(spark, rows)
    assert set(got) == {"takes off", "loses views"}
    noticed, since, factor = got["takes off"][0]
    assert 42 <= noticed <= 44 and 37 <= since <= 41 and factor > 1.45
    assert [(n, s >= 44) for n, s, _ in got["loses views"]] == [(50, True)] and got["loses views"][0][2] < 0.6


def step_by_step(views, limit):
    """The same test as a plain loop over one video's (day, views), five days old on day 0."""
    grown, aged, up, down, out = USUAL_POWER * USUAL_WEIGHT, USUAL_WEIGHT, 0.0, 0.0, []
    up_since = down_since = None
    for (d0, v0), (d, v) in zip(views, views[1:]):
        g, a = math.log((v + FEW_VIEWS) / (v0 + FEW_VIEWS)), math.log((d + 6) / (d0 + 6))
        off = g - a * grown / aged
        up_since, down_since = up_since if up > WOBBLE else d0, down_since if down > WOBBLE else d0
        up, down = max(0.0, up + off - SLACK * a), max(0.0, down - off - SLACK * a)
        if max(up, down) >= limit:
            out.append((d, up_since if up >= limit else down_since, round(math.exp(up if up >= limit else -down), 6)))
            grown, aged, up, down = USUAL_POWER * USUAL_WEIGHT, USUAL_WEIGHT, 0.0, 0.0
        else:
            grown, aged = grown + g, aged + a
    return out


def test_equals_a_plain_loop(spark):
    chance = random.Random(4)
    videos = {f"v{i}": [(d, chance.randrange(100, 400)) for d in sorted(chance.sample(range(60), 15))] for i in range(30)}
    got = found(spark, [r for name, views in videos.items() for r in series(name, views)], limit=0.3)
    want = {name: step_by_step(views, 0.3) for name, views in videos.items()}
    assert {name: [(a, b, round(f, 6)) for a, b, f in jumps] for name, jumps in got.items()} == {k: v for k, v in want.items() if v}
