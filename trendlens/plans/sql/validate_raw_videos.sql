WITH s AS (SELECT DISTINCT * FROM video_snapshots),
f AS (
  SELECT niche, run_at, video_id, loaded_at, 'title' AS column_name, title AS value FROM s WHERE title IS NULL
  UNION ALL SELECT niche, run_at, video_id, loaded_at, 'channel_id', channel_id FROM s WHERE channel_id IS NULL OR channel_id = ''
  UNION ALL SELECT niche, run_at, video_id, loaded_at, 'channel_title', channel_title FROM s WHERE channel_title IS NULL
  UNION ALL SELECT niche, run_at, video_id, loaded_at, 'published_at', published_at FROM s
    WHERE NOT COALESCE(regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?'), false)
  UNION ALL SELECT niche, run_at, video_id, loaded_at, 'days_since_published', days_since_published FROM s
    WHERE NOT COALESCE(regexp_full_match(days_since_published, '[0-9]+(\.[0-9])?'), false)
  UNION ALL SELECT niche, run_at, video_id, loaded_at, 'view_count', view_count FROM s WHERE NOT COALESCE(regexp_full_match(view_count, '[0-9]+'), false)
  UNION ALL SELECT niche, run_at, video_id, loaded_at, 'like_count', like_count FROM s WHERE NOT COALESCE(regexp_full_match(like_count, '[0-9]+'), false)
  UNION ALL SELECT niche, run_at, video_id, loaded_at, 'comment_count', comment_count FROM s WHERE NOT COALESCE(regexp_full_match(comment_count, '[0-9]+'), false)
  UNION ALL SELECT niche, run_at, video_id, loaded_at, 'subscriber_count', subscriber_count FROM s WHERE NOT COALESCE(regexp_full_match(subscriber_count, '[0-9]+'), false))
SELECT * FROM f
