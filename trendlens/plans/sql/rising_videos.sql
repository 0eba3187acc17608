SELECT niche, run_at, CAST(pos AS INTEGER) AS pos, video_id, title, prev_run_at, view_count, views_gained
FROM (
  SELECT g.*, row_number() OVER (PARTITION BY g.niche ORDER BY views_gained DESC, video_id) AS pos
  FROM (SELECT niche, video_id, run_at, title, view_count,
               lag(run_at) OVER (PARTITION BY niche, video_id ORDER BY run_at) AS prev_run_at,
               view_count - lag(view_count) OVER (PARTITION BY niche, video_id ORDER BY run_at) AS views_gained
        FROM {analyzed} a) g
  JOIN (SELECT niche, max(run_at) AS latest FROM {analyzed} b GROUP BY niche) l
    ON l.niche = g.niche AND l.latest = g.run_at
  WHERE prev_run_at IS NOT NULL) r
WHERE pos <= 10
