SELECT NULLIF(video_id, '') AS video_id, NULLIF(title, '') AS title, NULLIF(channel_id, '') AS channel_id,
       NULLIF(channel_title, '') AS channel_title, NULLIF(published_at, '') AS published_at, days_since_published,
       view_count, like_count, comment_count, NULLIF(thumbnail_url, '') AS thumbnail_url, subscriber_count,
       NULLIF(search_keyword, '') AS search_keyword, niche, run_at, engagement_rate, views_per_day,
       rank_by_views, rank_by_engagement, rank_by_growth
FROM {analyzed} a
