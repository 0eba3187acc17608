SELECT niche, channel_id, run_at, subscriber_count,
       lag(run_at) OVER (PARTITION BY niche, channel_id ORDER BY run_at) AS prev_run_at,
       lag(subscriber_count) OVER (PARTITION BY niche, channel_id ORDER BY run_at) AS prev_subscribers,
       subscriber_count - lag(subscriber_count) OVER (PARTITION BY niche, channel_id ORDER BY run_at) AS change
FROM {channels} c
