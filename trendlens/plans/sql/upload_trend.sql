SELECT niche, run_at, CAST(floor(days_since_published / 7) AS BIGINT) AS week_bucket,
       CASE WHEN floor(days_since_published / 7) = 0 THEN 'This week'
            ELSE CAST(CAST(floor(days_since_published / 7) AS BIGINT) AS VARCHAR) || 'w ago' END AS label,
       count(*) AS upload_count
FROM {analyzed} a
WHERE days_since_published <= 90
GROUP BY ALL
