"""Building small raw-snapshot tables for tests."""

import datetime as dt

from trendlens.schemas import SNAPSHOT

RUN = dt.datetime(2026, 9, 1, 14, 0, tzinfo=dt.timezone.utc)


def snapshot_row(video_id, title="a video", views="1000", likes="10", comments="0", age="5.0",
                 channel_id="UCx", channel_title="Chan", subscribers="5", published="2026-08-20T00:00:00Z",
                 keyword="kw", niche="n1", run_at=RUN, loaded_at=None, thumb="t"):
    loaded_at = loaded_at or run_at + dt.timedelta(minutes=5)
    return (video_id, title, channel_id, channel_title, published, age, views, likes, comments, thumb,
            subscribers, keyword, niche, run_at, loaded_at)


def snapshots(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT)
