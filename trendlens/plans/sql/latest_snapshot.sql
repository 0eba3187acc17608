SELECT s.niche, s.run_at, strftime(s.run_at AT TIME ZONE 'UTC', '%Y%m%d') AS report_date,
       count(DISTINCT s.video_id) AS video_count
FROM video_snapshots s
JOIN (SELECT niche, max(run_at) AS run_at FROM video_snapshots GROUP BY niche) l
  ON l.niche = s.niche AND l.run_at = s.run_at
GROUP BY s.niche, s.run_at
