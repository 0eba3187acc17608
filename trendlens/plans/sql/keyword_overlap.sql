SELECT p.niche, p.run_at, p.keyword_pos, any_value(p.keyword) AS keyword, count(*) AS hits,
       count(*) FILTER (WHERE f.first_pos = p.keyword_pos) AS first_claims,
       count(*) - count(*) FILTER (WHERE f.first_pos = p.keyword_pos) AS overlap
FROM (SELECT DISTINCT niche, run_at, keyword_pos, keyword, video_id FROM {hits} h) p
JOIN (SELECT niche, run_at, video_id, min(keyword_pos) AS first_pos FROM {hits} h2 GROUP BY ALL) f
  ON p.niche = f.niche AND p.run_at = f.run_at AND p.video_id = f.video_id
GROUP BY p.niche, p.run_at, p.keyword_pos
