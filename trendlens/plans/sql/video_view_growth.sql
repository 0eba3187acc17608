SELECT niche, video_id, run_at, prev_run_at, view_count, view_count - prev_views AS views_gained,
       (epoch_us(run_at) - epoch_us(prev_run_at)) / 1000000.0 / 86400.0 AS days_between,
       (view_count - prev_views) / ((epoch_us(run_at) - epoch_us(prev_run_at)) / 1000000.0 / 86400.0) AS gain_per_day
FROM (SELECT niche, video_id, run_at, view_count,
             lag(run_at) OVER (PARTITION BY niche, video_id ORDER BY run_at) AS prev_run_at,
             lag(view_count) OVER (PARTITION BY niche, video_id ORDER BY run_at) AS prev_views
      FROM {analyzed} a) g
WHERE prev_run_at IS NOT NULL
