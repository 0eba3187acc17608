SELECT CAST(run_at AT TIME ZONE 'UTC' AS DATE) AS run_day, channel_id, count(DISTINCT niche) AS niche_count,
       count(DISTINCT video_id) AS video_count, CAST(sum(view_count) AS BIGINT) AS total_views
FROM {analyzed} a
WHERE channel_id IS NOT NULL AND channel_id <> ''
GROUP BY ALL
HAVING count(DISTINCT niche) >= 2
