SELECT niche, run_at, video_id, published_ts,
       CASE WHEN published_ts IS NULL THEN 0.0
            ELSE CAST(printf('%.1f', greatest((epoch_us(run_at) - epoch_us(published_ts)) / 1000000.0 / 86400.0, 0.1)) AS DOUBLE)
       END AS age_days
FROM {published} p
