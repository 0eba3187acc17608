WITH items AS (
  SELECT run_at, fetch_seq, unnest(items) AS item, generate_subscripts(items, 1) AS ipos
  FROM (SELECT *, TRY_CAST(json_extract(body, '$.items') AS JSON[]) AS items FROM channel_responses
        WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT')),
counts AS (
  SELECT run_at, fetch_seq, ipos, json_extract_string(item, '$.id') AS channel_id,
         trim(json_extract_string(item, '$.statistics.subscriberCount')) AS n
  FROM items WHERE COALESCE(json_extract_string(item, '$.statistics.hiddenSubscriberCount'), 'false') <> 'true'),
known AS (
  SELECT channel_id, run_at AS known_at, arg_max(CAST(n AS BIGINT), (fetch_seq, ipos)) AS subscriber_count
  FROM counts WHERE channel_id <> '' AND regexp_full_match(n, '[+-]?[0-9]+') GROUP BY ALL)
SELECT c.niche, c.run_at, c.video_id, c.channel_id, k.subscriber_count, k.known_at
FROM {current} c ASOF LEFT JOIN known k ON c.channel_id = k.channel_id AND c.run_at >= k.known_at
