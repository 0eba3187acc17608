"""Moments when a video's growth suddenly changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.time import days_between, parse_iso_instant

# Views grow about with a power of a video's age.  Until its own appearances say more, a video is taken to have this one.
USUAL_POWER = 0.5
USUAL_WEIGHT = 1.0
# A change counts once views are this far from the expected ones, as a natural logarithm: about 1.5 times as many, or as few.
LIMIT = 0.4
# Departures up to this are the usual wobble of counts, so the change began after them.
WOBBLE = 0.1
# Added to all counts, so that a handful of views more is no take-off.
FEW_VIEWS = 10
# Slower departures than this, per e-fold of age, are fading or warming up and no sudden change.
SLACK = 0.25

_JUMPS = "array<struct<run_at: timestamp, since: timestamp, view_count: bigint, departure: double>>"
_STATE = f"struct<grown: double, aged: double, up: double, down: double, up_since: timestamp, down_since: timestamp, jumps: {_JUMPS}>"


def _next_state(s: Column, g: Column, limit: float) -> Column:
    """The running sums after one more gap between appearances; a sum that reaches ``limit`` is noted and all start anew."""
    off = g["grown"] - g["aged"] * s["grown"] / s["aged"]
    up = F.greatest(F.lit(0.0), s["up"] + off - SLACK * g["aged"])
    down = F.greatest(F.lit(0.0), s["down"] - off - SLACK * g["aged"])
    since = lambda total, start: F.when(s[total] > WOBBLE, s[start]).otherwise(g["prev_run_at"])
    up_since, down_since = since("up", "up_since"), since("down", "down_since")
    jumped = (up >= limit) | (down >= limit)
    jump = F.struct(g["run_at"], F.when(up >= limit, up_since).otherwise(down_since), g["view_count"], F.when(up >= limit, up).otherwise(-down))
    start = F.struct(F.lit(USUAL_POWER * USUAL_WEIGHT), F.lit(USUAL_WEIGHT), F.lit(0.0), F.lit(0.0), g["run_at"], g["run_at"],
                     F.concat(s["jumps"], F.array(jump).cast(_JUMPS)))
    more = F.struct(s["grown"] + g["grown"], s["aged"] + g["aged"], up, down, up_since, down_since, s["jumps"])
    return F.when(jumped, start.cast(_STATE)).otherwise(more.cast(_STATE))


def view_jumps(rows: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Appearances at which a video has far more or far fewer views than its growth so far led to expect.

    Two running sums per video, one for each direction, add up how far views depart from the expected ones and fall
    back to zero while growth is as usual (a cumulative-sum test).  ``since`` is the last appearance with usual
    growth, ``factor`` how many times the expected views it brought.  A take-off that lasts is reported again each time it has
    brought as much again.  Appearances without views are failed counts and are skipped.  A video has at most one row per run, so
    its list is short however many videos there are.
    """
    one = Window.partitionBy("niche", "video_id")
    order = one.orderBy("run_at")
    seen = rows.where("view_count > 0").select("niche", "video_id", "run_at", "view_count", parse_iso_instant(F.col("published_at")).alias("published"))
    # Without a usable time of publishing, a video counts as a day old when it first appears.
    born = F.coalesce(F.min("published").over(one), F.min("run_at").over(one) - F.expr("INTERVAL 1 DAY"))
    aged = seen.withColumn("age", F.log(F.greatest(days_between(F.col("run_at"), born), F.lit(0.0)) + 1)).withColumn("size", F.log(F.col("view_count") + FEW_VIEWS))
    gap = lambda c: F.col(c) - F.lag(c).over(order)
    gaps = aged.select("niche", "video_id", "run_at", "view_count", F.lag("run_at").over(order).alias("prev_run_at"),
                       gap("size").alias("grown"), gap("age").alias("aged")).where("prev_run_at is not null")
    lists = gaps.groupBy("niche", "video_id").agg(F.sort_array(F.collect_list(F.struct("run_at", "prev_run_at", "view_count", "grown", "aged"))).alias("gaps"))
    nothing = F.lit(None).cast("timestamp")
    start = F.struct(F.lit(USUAL_POWER * USUAL_WEIGHT), F.lit(USUAL_WEIGHT), F.lit(0.0), F.lit(0.0), nothing, nothing, F.array()).cast(_STATE)
    jumps = lists.select("niche", "video_id", F.inline(F.aggregate("gaps", start, lambda s, g: _next_state(s, g, limit), lambda s: s["jumps"])))
    return jumps.select("niche", "video_id", "run_at", "since", "view_count", F.exp("departure").alias("factor"))
