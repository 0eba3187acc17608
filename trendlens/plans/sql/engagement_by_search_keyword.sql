SELECT niche, run_at, search_keyword, count(*) AS video_count, CAST(sum(view_count) AS BIGINT) AS total_views,
       round_even(sum(CAST(round(engagement_rate * 100) AS BIGINT)) / count(*), 0) / 100.0 AS avg_engagement
FROM {analyzed} a
GROUP BY niche, run_at, search_keyword
