SELECT niche, run_at, video_id, title, engagement_rate
FROM (
  SELECT a.*, row_number() OVER (PARTITION BY a.niche, a.run_at ORDER BY a.engagement_rate DESC, a.video_id) AS pos
  FROM {analyzed} a
  JOIN (SELECT niche, run_at, quantile_cont(engagement_rate, 0.9) AS p90 FROM {analyzed} b GROUP BY niche, run_at) p
    ON a.niche = p.niche AND a.run_at = p.run_at
  WHERE a.engagement_rate > p.p90) r
WHERE pos = 1
