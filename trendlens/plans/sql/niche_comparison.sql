WITH s AS {summary},
d AS (SELECT * FROM (SELECT *, CAST(run_at AT TIME ZONE 'UTC' AS DATE) AS run_day,
                            row_number() OVER (PARTITION BY niche, CAST(run_at AT TIME ZONE 'UTC' AS DATE) ORDER BY run_at DESC) AS rn
                     FROM s) x WHERE rn = 1)
SELECT run_day, niche, run_at, total_videos, avg_views, avg_engagement_rate,
       rank() OVER (PARTITION BY run_day ORDER BY avg_views DESC) AS views_rank,
       rank() OVER (PARTITION BY run_day ORDER BY avg_engagement_rate DESC) AS engagement_rank
FROM d
