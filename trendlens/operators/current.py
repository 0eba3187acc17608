"""Current-row selection: one row per run and video out of repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.schemas import RAW_COLUMNS, VIDEO_KEY


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per ``keys``, the row greatest by the ``order`` columns (NULL lowest).

    A single ``max(struct)`` aggregation: it combines partially before the
    shuffle, is idempotent (loading the same rows twice changes nothing) and
    does not depend on arrival order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in order + rest]) \
              .select(*df.columns)


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per (niche, run_at, video_id) the row with the latest loaded_at.

    Remaining ties keep the greatest row comparing the text columns in table
    order; exact repeats collapse.
    """
    return latest_per_key(snapshots, VIDEO_KEY, ["loaded_at"] + [c for c in RAW_COLUMNS if c != "video_id"])
