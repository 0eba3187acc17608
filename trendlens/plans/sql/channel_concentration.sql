WITH g AS (SELECT niche, run_at, channel_title, sum(view_count) AS v FROM {analyzed} a
           WHERE channel_title IS NOT NULL AND channel_title <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY niche, run_at ORDER BY v DESC, channel_title) AS pos FROM g)
SELECT niche, run_at, count(*) AS channels, CAST(sum(v) AS BIGINT) AS total_views,
       CASE WHEN sum(v) <> 0 THEN max(v) / CAST(sum(v) AS DOUBLE) END AS top_share,
       CASE WHEN sum(v) <> 0 THEN sum(v) FILTER (WHERE pos <= 10) / CAST(sum(v) AS DOUBLE) END AS top10_share,
       CASE WHEN sum(v) <> 0 THEN sum(CAST(v AS DOUBLE) * v) / (CAST(sum(v) AS DOUBLE) * sum(v)) END AS hhi
FROM r GROUP BY niche, run_at
