(
  SELECT niche, run_at, video_id, fetch_seq,
         COALESCE(json_extract_string(item, '$.snippet.title'), '') AS title,
         COALESCE(json_extract_string(item, '$.snippet.channelId'), '') AS channel_id,
         COALESCE(json_extract_string(item, '$.snippet.channelTitle'), '') AS channel_title,
         COALESCE(json_extract_string(item, '$.snippet.publishedAt'), '') AS published_at,
         COALESCE(json_extract_string(item, '$.snippet.thumbnails.high.url'), '') AS thumbnail_url,
         COALESCE(CASE WHEN regexp_full_match(trim(json_extract_string(item, '$.statistics.viewCount')), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(json_extract_string(item, '$.statistics.viewCount')) AS BIGINT) END, 0) AS view_count,
         COALESCE(CASE WHEN regexp_full_match(trim(json_extract_string(item, '$.statistics.likeCount')), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(json_extract_string(item, '$.statistics.likeCount')) AS BIGINT) END, 0) AS like_count,
         COALESCE(CASE WHEN regexp_full_match(trim(json_extract_string(item, '$.statistics.commentCount')), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(json_extract_string(item, '$.statistics.commentCount')) AS BIGINT) END, 0) AS comment_count
  FROM (
    SELECT *, row_number() OVER (PARTITION BY niche, run_at, video_id ORDER BY fetch_seq DESC, ipos DESC) AS rn
    FROM (
      SELECT niche, run_at, fetch_seq, item, ipos, json_extract_string(item, '$.id') AS video_id
      FROM (
        SELECT niche, run_at, fetch_seq, unnest(items) AS item, generate_subscripts(items, 1) AS ipos
        FROM (SELECT *, TRY_CAST(json_extract(body, '$.items') AS JSON[]) AS items
              FROM (SELECT DISTINCT * FROM video_responses) v
              WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT') a) i
      WHERE json_extract_string(item, '$.id') IS NOT NULL) c) w
  WHERE rn = 1
)
