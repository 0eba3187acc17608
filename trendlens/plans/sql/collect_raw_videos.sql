SELECT video_id, title, channel_id, channel_title, published_at,
       CASE WHEN published_ts IS NULL THEN 0.0
            ELSE CAST(printf('%.1f', greatest((epoch_us(run_at) - epoch_us(published_ts)) / 1000000.0 / 86400.0, 0.1)) AS DOUBLE)
       END AS days_since_published,
       view_count, like_count, comment_count, thumbnail_url, subscriber_count, search_keyword, niche, run_at
FROM (
  SELECT d.video_id, d.title, d.channel_id, d.channel_title, d.published_at,
         CASE WHEN regexp_full_match(d.published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches(d.published_at, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN d.published_at
                                 ELSE d.published_at || '+00:00' END AS TIMESTAMPTZ) END AS published_ts,
         d.view_count, d.like_count, d.comment_count, d.thumbnail_url,
         COALESCE(c.subscriber_count, 0) AS subscriber_count,
         k.keyword AS search_keyword, k.niche, k.run_at
  FROM (SELECT niche, run_at, video_id, arg_min(keyword, keyword_pos) AS keyword FROM {hits} h GROUP BY ALL) k
  JOIN {details} d ON d.niche = k.niche AND d.run_at = k.run_at AND d.video_id = k.video_id
  LEFT JOIN {channels} c ON c.niche = d.niche AND c.run_at = d.run_at AND c.channel_id = d.channel_id) x
