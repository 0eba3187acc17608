(
  SELECT response_id, niche, run_at, keyword_pos, keyword, page, CAST(hit_pos AS INTEGER) AS hit_pos,
         json_extract_string(item, '$.id.videoId') AS video_id
  FROM (
    SELECT response_id, niche, run_at, keyword_pos, keyword, page,
           unnest(items) AS item, generate_subscripts(items, 1) AS hit_pos
    FROM (
      SELECT *, TRY_CAST(json_extract(body, '$.items') AS JSON[]) AS items
      FROM (SELECT DISTINCT * FROM search_responses) s
      WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT') a) i
  WHERE json_extract_string(item, '$.id.videoId') IS NOT NULL
)
