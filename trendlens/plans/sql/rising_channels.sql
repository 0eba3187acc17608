WITH a AS {analyzed},
runs AS (SELECT niche, run_at, lag(run_at) OVER (PARTITION BY niche ORDER BY run_at) AS prev_run_at
         FROM (SELECT DISTINCT niche, run_at FROM a) r),
pairs AS (SELECT r.* FROM runs r JOIN (SELECT niche, max(run_at) AS run_at FROM a GROUP BY niche) l
            ON l.niche = r.niche AND l.run_at = r.run_at
          WHERE r.prev_run_at IS NOT NULL),
g AS (SELECT niche, run_at, channel_title, CAST(sum(view_count) AS BIGINT) AS total_views FROM a
      WHERE channel_title IS NOT NULL AND channel_title <> '' GROUP BY ALL),
j AS (SELECT c.niche, c.run_at, c.channel_title, c.total_views, p.prev_run_at, o.total_views AS prev_total_views,
             c.total_views - o.total_views AS views_gained
      FROM g c JOIN pairs p ON p.niche = c.niche AND p.run_at = c.run_at
      JOIN g o ON o.niche = c.niche AND o.run_at = p.prev_run_at AND o.channel_title = c.channel_title)
SELECT niche, run_at, CAST(pos AS INTEGER) AS pos, channel_title, total_views, prev_run_at, prev_total_views, views_gained
FROM (SELECT *, row_number() OVER (PARTITION BY niche ORDER BY views_gained DESC, channel_title) AS pos FROM j) x
WHERE pos <= 10
