WITH l AS {leaderboard},
runs AS (SELECT niche, run_at, lag(run_at) OVER (PARTITION BY niche ORDER BY run_at) AS prev_run_at
         FROM (SELECT DISTINCT niche, run_at FROM video_snapshots) r)
SELECT l.niche, l.run_at, l.pos, l.channel_title, l.total_views, p.pos AS prev_pos,
       CAST(p.pos - l.pos AS INTEGER) AS pos_change, l.total_views - p.total_views AS views_change
FROM l JOIN runs r ON r.niche = l.niche AND r.run_at = l.run_at
LEFT JOIN l p ON p.niche = l.niche AND p.run_at = r.prev_run_at AND p.channel_title = l.channel_title
