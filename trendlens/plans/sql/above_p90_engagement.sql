SELECT a.niche, a.run_at, a.video_id, a.engagement_rate, p.p90
FROM {analyzed} a
JOIN (SELECT niche, run_at, quantile_cont(engagement_rate, 0.9) AS p90 FROM {analyzed} b GROUP BY niche, run_at) p
  ON a.niche = p.niche AND a.run_at = p.run_at
WHERE a.engagement_rate > p.p90
