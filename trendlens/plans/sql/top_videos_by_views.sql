SELECT niche, run_at, CAST(pos AS INTEGER) AS pos, video_id, title, channel_title, view_count, like_count,
       comment_count, engagement_rate, days_since_published, thumbnail_url
FROM (SELECT *, row_number() OVER (PARTITION BY niche, run_at ORDER BY view_count DESC, video_id) AS pos
      FROM {analyzed} a) r
WHERE pos <= 10
