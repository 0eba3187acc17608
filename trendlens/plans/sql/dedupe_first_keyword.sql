SELECT niche, run_at, video_id, CAST(min(keyword_pos) AS INTEGER) AS keyword_pos, arg_min(keyword, keyword_pos) AS keyword
FROM {hits} h
GROUP BY niche, run_at, video_id
