SELECT DISTINCT niche, run_at, channel_id FROM {details} d WHERE channel_id <> ''
