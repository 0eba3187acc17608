WITH stored AS (
  SELECT 'search_responses' AS table_name, niche, run_at, count(*) AS stored_rows FROM search_responses GROUP BY ALL
  UNION ALL SELECT 'video_responses', niche, run_at, count(*) FROM video_responses GROUP BY ALL
  UNION ALL SELECT 'channel_responses', niche, run_at, count(*) FROM channel_responses GROUP BY ALL
  UNION ALL SELECT 'video_snapshots', niche, run_at, count(*) FROM video_snapshots GROUP BY ALL),
kept AS (
  SELECT 'search_responses' AS table_name, niche, run_at, count(*) AS kept_rows FROM (SELECT DISTINCT * FROM search_responses) GROUP BY ALL
  UNION ALL SELECT 'video_responses', niche, run_at, count(*) FROM (SELECT DISTINCT * FROM video_responses) GROUP BY ALL
  UNION ALL SELECT 'channel_responses', niche, run_at, count(*) FROM (SELECT DISTINCT * FROM channel_responses) GROUP BY ALL
  UNION ALL SELECT 'video_snapshots', niche, run_at, count(*) FROM (SELECT DISTINCT * FROM video_snapshots) GROUP BY ALL)
SELECT * FROM stored JOIN kept USING (table_name, niche, run_at)
