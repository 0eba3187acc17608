WITH pages AS (SELECT DISTINCT response_id, fetched_at FROM search_responses),
found AS (
  SELECT h.niche, h.run_at, h.video_id, min(p.fetched_at) AS found_at
  FROM {hits} h JOIN pages p USING (response_id) GROUP BY ALL),
lookups AS (
  SELECT niche, run_at, fetched_at, unnest(TRY_CAST(json_extract(body, '$.items') AS JSON[])) AS item
  FROM video_responses WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
detailed AS (
  SELECT niche, run_at, json_extract_string(item, '$.id') AS video_id, min(fetched_at) AS details_at FROM lookups GROUP BY ALL),
latest AS (
  SELECT greatest((SELECT max(fetched_at) FROM search_responses), (SELECT max(fetched_at) FROM video_responses)) AS newest)
SELECT f.niche, f.run_at, f.video_id, f.found_at, d.details_at
FROM found f LEFT JOIN detailed d ON f.niche = d.niche AND f.run_at = d.run_at AND f.video_id = d.video_id
WHERE COALESCE(d.details_at, (SELECT newest FROM latest)) > f.found_at + INTERVAL 1 HOUR
