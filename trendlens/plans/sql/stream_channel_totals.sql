SELECT niche, run_at, channel_title, CAST(sum(view_count) AS BIGINT) AS total_views, count(*) AS video_count
FROM {analyzed} a
WHERE channel_title IS NOT NULL AND channel_title <> ''
GROUP BY niche, run_at, channel_title
