SELECT niche, run_at, video_id, days_since_published, view_count, like_count, comment_count, subscriber_count
FROM {analyzed} a
