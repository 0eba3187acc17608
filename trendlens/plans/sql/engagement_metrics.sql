SELECT niche, run_at, video_id, engagement_rate, views_per_day FROM {analyzed} a
