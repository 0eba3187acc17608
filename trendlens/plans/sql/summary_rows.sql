(
  SELECT niche, run_at, count(*) AS total_videos,
         CAST(trunc(sum(view_count) / count(*)) AS BIGINT) AS avg_views,
         CAST(trunc(quantile_cont(view_count, 0.5)) AS BIGINT) AS median_views,
         max(view_count) AS max_views,
         round_even(sum(CAST(round(engagement_rate * 100) AS BIGINT)) / count(*), 0) / 100.0 AS avg_engagement_rate,
         count(DISTINCT CASE WHEN channel_title <> '' THEN channel_title END) AS total_unique_channels
  FROM {analyzed} a
  GROUP BY niche, run_at
)
