SELECT NULLIF(video_id, '') AS video_id, NULLIF(title, '') AS title, NULLIF(channel_id, '') AS channel_id,
       NULLIF(channel_title, '') AS channel_title, NULLIF(published_at, '') AS published_at,
       NULLIF(days_since_published, '') AS days_since_published, NULLIF(view_count, '') AS view_count,
       NULLIF(like_count, '') AS like_count, NULLIF(comment_count, '') AS comment_count,
       NULLIF(thumbnail_url, '') AS thumbnail_url, NULLIF(subscriber_count, '') AS subscriber_count,
       NULLIF(search_keyword, '') AS search_keyword, niche, run_at
FROM {current} c
