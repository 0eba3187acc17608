SELECT niche, run_at, keyword_pos, keyword, CAST(hit_pos AS INTEGER) AS hit_pos, video_id, view_count
FROM (
  SELECT p.niche, p.run_at, t.keyword_pos, t.keyword, p.video_id, p.views AS view_count,
         row_number() OVER (PARTITION BY p.niche, p.run_at, t.keyword_pos ORDER BY p.views DESC, p.video_id) AS hit_pos
  FROM (SELECT *, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS toks,
               COALESCE(CASE WHEN regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                             THEN CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) END, 0) AS views
        FROM {published} q
        WHERE title IS NOT NULL AND published_ts >= run_at - INTERVAL 90 DAY) p
  JOIN (SELECT niche, keyword_pos, keyword, regexp_extract_all(lower(keyword), '[\p{L}\p{N}]+') AS terms FROM search_terms) t
    ON t.niche = p.niche
  WHERE list_has_all(p.toks, t.terms)) r
WHERE hit_pos <= 50
