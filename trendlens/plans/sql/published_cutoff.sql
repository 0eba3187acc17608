SELECT niche, run_at, video_id, published_ts FROM {published} p
WHERE published_ts >= run_at - INTERVAL 90 DAY
