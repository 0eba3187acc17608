SELECT niche, video_id, arg_max_null(channel_id, run_at) AS channel_id, min(run_at) AS first_run_at,
       max(run_at) AS last_run_at, count(DISTINCT run_at) AS runs, max(view_count) AS max_views
FROM {analyzed} a
GROUP BY niche, video_id
