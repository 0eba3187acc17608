SELECT niche, run_at,
       count(*) FILTER (WHERE days_since_published <= 7) AS last_7_days,
       count(*) FILTER (WHERE days_since_published <= 30) AS last_30_days,
       count(*) FILTER (WHERE days_since_published <= 90) AS last_90_days
FROM {analyzed} a
GROUP BY niche, run_at
