SELECT niche, run_at, CAST(pos AS INTEGER) AS pos, channel_title, total_views, video_count, avg_engagement, subscriber_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY niche, run_at ORDER BY total_views DESC, channel_title) AS pos
  FROM (
    SELECT niche, run_at, channel_title,
           CAST(sum(view_count) AS BIGINT) AS total_views,
           count(video_id) AS video_count,
           round_even(sum(CAST(round(engagement_rate * 100) AS BIGINT)) / count(*), 0) / 100.0 AS avg_engagement,
           arg_min(subscriber_count, (-view_count, video_id)) AS subscriber_count
    FROM {analyzed} a
    WHERE channel_title IS NOT NULL AND channel_title <> ''
    GROUP BY niche, run_at, channel_title) g) r
WHERE pos <= 10
