SELECT niche, run_at, video_id, COALESCE(regexp_matches(lower(title), 'tutorial|how to|guide|step'), false) AS is_tutorial
FROM {analyzed} a
