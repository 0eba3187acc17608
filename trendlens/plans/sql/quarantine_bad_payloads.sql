WITH r AS (
  SELECT 'search_responses' AS source, response_id AS row_key, niche, run_at,
         CASE WHEN http_status <> 200 THEN 'http_error'
              WHEN body IS NULL THEN 'null_body'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
              WHEN json_type(json_extract(body, '$.items')) IS DISTINCT FROM 'ARRAY' THEN 'no_items' END AS reason
  FROM (SELECT DISTINCT * FROM search_responses) s
  UNION ALL
  SELECT 'video_responses', fetch_seq, niche, run_at,
         CASE WHEN body IS NULL THEN 'null_body'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
              WHEN json_type(json_extract(body, '$.items')) IS DISTINCT FROM 'ARRAY' THEN 'no_items' END
  FROM (SELECT DISTINCT * FROM video_responses) v
  UNION ALL
  SELECT 'channel_responses', fetch_seq, niche, run_at,
         CASE WHEN body IS NULL THEN 'null_body'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
              WHEN json_type(json_extract(body, '$.items')) IS DISTINCT FROM 'ARRAY' THEN 'no_items' END
  FROM (SELECT DISTINCT * FROM channel_responses) c)
SELECT * FROM r WHERE reason IS NOT NULL
