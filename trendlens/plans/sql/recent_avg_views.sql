SELECT niche, run_at, count(*) AS recent_count, CAST(trunc(sum(view_count) / count(*)) AS BIGINT) AS avg_views
FROM {analyzed} a
WHERE days_since_published <= 30
GROUP BY niche, run_at
