SELECT niche, run_at, quantile_cont(engagement_rate, 0.9) AS p90
FROM {analyzed} a
GROUP BY niche, run_at
