(
  SELECT niche, run_at, channel_id,
         COALESCE(CASE WHEN regexp_full_match(trim(json_extract_string(item, '$.statistics.subscriberCount')), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(json_extract_string(item, '$.statistics.subscriberCount')) AS BIGINT) END, 0) AS subscriber_count
  FROM (
    SELECT *, row_number() OVER (PARTITION BY niche, run_at, channel_id ORDER BY fetch_seq DESC, ipos DESC) AS rn
    FROM (
      SELECT niche, run_at, fetch_seq, item, ipos, json_extract_string(item, '$.id') AS channel_id
      FROM (
        SELECT niche, run_at, fetch_seq, unnest(items) AS item, generate_subscripts(items, 1) AS ipos
        FROM (SELECT *, TRY_CAST(json_extract(body, '$.items') AS JSON[]) AS items
              FROM (SELECT DISTINCT * FROM channel_responses) v
              WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT') a) i
      WHERE json_extract_string(item, '$.id') IS NOT NULL) c) w
  WHERE rn = 1
)
