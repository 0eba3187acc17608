WITH seen AS (
  SELECT niche, video_id, epoch_us(run_at) AS t, view_count AS v, lag(epoch_us(run_at)) OVER w AS t0, lag(view_count) OVER w AS v0
  FROM {analyzed} a WHERE view_count > 0 WINDOW w AS (PARTITION BY niche, video_id ORDER BY run_at)),
days AS (
  SELECT *, unnest(range(t0 // 86400000000, (t - 1) // 86400000000 + 1)) AS d FROM seen WHERE t0 IS NOT NULL)
SELECT niche, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       sum(CAST(v - v0 AS DOUBLE) * (least(t, (d + 1) * 86400000000) - greatest(t0, d * 86400000000)) / (t - t0)) AS views_gained,
       count(DISTINCT video_id) AS videos
FROM days GROUP BY ALL
