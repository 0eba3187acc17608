(
  SELECT niche, run_at, CAST(pos AS INTEGER) AS pos, video_id, title, channel_title, view_count, engagement_rate,
         days_since_published
  FROM (SELECT *, row_number() OVER (PARTITION BY niche, run_at ORDER BY engagement_rate DESC, video_id) AS pos
        FROM {analyzed} a WHERE view_count >= 1000) r
  WHERE pos <= 10
)
