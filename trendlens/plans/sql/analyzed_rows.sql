(
  SELECT m.*,
         rank() OVER (PARTITION BY niche, run_at ORDER BY view_count DESC) AS rank_by_views,
         rank() OVER (PARTITION BY niche, run_at ORDER BY engagement_rate DESC) AS rank_by_engagement,
         rank() OVER (PARTITION BY niche, run_at ORDER BY views_per_day DESC NULLS LAST) AS rank_by_growth
  FROM (
    SELECT c.*,
           CASE WHEN view_count > 0
                THEN CAST(printf('%.2f', (like_count + comment_count) / CAST(view_count AS DOUBLE) * 100) AS DOUBLE)
                ELSE 0.0 END AS engagement_rate,
           CASE WHEN days_since_published <> 0
                THEN CAST(round_even(view_count / days_since_published, 0) AS BIGINT) END AS views_per_day
    FROM (
      SELECT video_id, title, channel_id, channel_title, published_at,
             COALESCE(CASE WHEN regexp_full_match(trim(days_since_published), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           THEN TRY_CAST(trim(days_since_published) AS DOUBLE) END, 1.0) AS days_since_published,
             COALESCE(CASE WHEN regexp_full_match(trim(view_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           THEN CAST(trunc(TRY_CAST(trim(view_count) AS DOUBLE)) AS BIGINT) END, 0) AS view_count,
             COALESCE(CASE WHEN regexp_full_match(trim(like_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           THEN CAST(trunc(TRY_CAST(trim(like_count) AS DOUBLE)) AS BIGINT) END, 0) AS like_count,
             COALESCE(CASE WHEN regexp_full_match(trim(comment_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           THEN CAST(trunc(TRY_CAST(trim(comment_count) AS DOUBLE)) AS BIGINT) END, 0) AS comment_count,
             thumbnail_url,
             COALESCE(CASE WHEN regexp_full_match(trim(subscriber_count), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           THEN CAST(trunc(TRY_CAST(trim(subscriber_count) AS DOUBLE)) AS BIGINT) END, 0) AS subscriber_count,
             search_keyword, niche, run_at
      FROM (
        SELECT *, row_number() OVER (
                    PARTITION BY niche, run_at, video_id
                    ORDER BY loaded_at DESC, title DESC NULLS LAST, channel_id DESC NULLS LAST,
                             channel_title DESC NULLS LAST, published_at DESC NULLS LAST,
                             days_since_published DESC NULLS LAST, view_count DESC NULLS LAST,
                             like_count DESC NULLS LAST, comment_count DESC NULLS LAST,
                             thumbnail_url DESC NULLS LAST, subscriber_count DESC NULLS LAST,
                             search_keyword DESC NULLS LAST) AS rn
        FROM video_snapshots) s
      WHERE rn = 1) c) m
)
