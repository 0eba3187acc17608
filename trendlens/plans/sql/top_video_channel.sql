SELECT niche, run_at, video_id, channel_title, view_count
FROM (SELECT *, row_number() OVER (PARTITION BY niche, run_at ORDER BY view_count DESC, video_id) AS pos
      FROM {analyzed} a) r
WHERE pos = 1
