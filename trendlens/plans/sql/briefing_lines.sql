SELECT niche, run_at, 'trending' AS section, pos,
       pos || '. ' || COALESCE(title, '') || chr(10) || '   ' || COALESCE(channel_title, '') || ' · '
       || CASE WHEN view_count >= 1000000 THEN printf('%.1f', view_count / 1000000.0) || 'M'
               WHEN view_count >= 1000 THEN printf('%.0f', view_count / 1000.0) || 'K'
               ELSE CAST(view_count AS VARCHAR) END
       || ' views · ' || CAST(trunc(days_since_published) AS BIGINT) || 'd ago' || chr(10) || '   https://youtube.com/watch?v=' || video_id AS text
FROM {top_views} v WHERE pos <= 5
UNION ALL
SELECT niche, run_at, 'engaging', pos,
       pos || '. ' || COALESCE(title, '') || chr(10) || '   ' || CAST(engagement_rate AS VARCHAR) || '% engagement · '
       || CASE WHEN view_count >= 1000000 THEN printf('%.1f', view_count / 1000000.0) || 'M'
               WHEN view_count >= 1000 THEN printf('%.0f', view_count / 1000.0) || 'K'
               ELSE CAST(view_count AS VARCHAR) END
       || ' views' || chr(10) || '   https://youtube.com/watch?v=' || video_id
FROM {top_engagement} e WHERE pos <= 5
UNION ALL
SELECT niche, run_at, 'keywords', 1, string_agg(word, '  ·  ' ORDER BY pos)
FROM {keywords} k WHERE pos <= 10 GROUP BY niche, run_at
UNION ALL
SELECT niche, run_at, 'channels', pos,
       pos || '. ' || COALESCE(channel_title, '') || ' — '
       || CASE WHEN total_views >= 1000000 THEN printf('%.1f', total_views / 1000000.0) || 'M'
               WHEN total_views >= 1000 THEN printf('%.0f', total_views / 1000.0) || 'K'
               ELSE CAST(total_views AS VARCHAR) END || ' views'
FROM {leaderboard} l WHERE pos <= 5
UNION ALL
SELECT niche, run_at, 'recommendations', pos, pos || '. ' || message FROM {recommendations} r
