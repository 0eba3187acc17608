SELECT niche, run_at, 'views' AS table_name, pos,
       CASE WHEN length(title) > 40 THEN substr(title, 1, 40) || '…' ELSE title END AS label,
       CASE WHEN view_count >= 1000000 THEN printf('%.1f', view_count / 1000000.0) || 'M'
            WHEN view_count >= 1000 THEN printf('%.0f', view_count / 1000.0) || 'K'
            ELSE CAST(view_count AS VARCHAR) END AS value
FROM {top_views} v WHERE pos <= 8
UNION ALL
SELECT niche, run_at, 'engagement', pos,
       CASE WHEN length(title) > 40 THEN substr(title, 1, 40) || '…' ELSE title END,
       CAST(engagement_rate AS VARCHAR) || '%'
FROM {top_engagement} e WHERE pos <= 8
UNION ALL
SELECT niche, run_at, 'channels', pos,
       CASE WHEN length(channel_title) > 35 THEN substr(channel_title, 1, 35) || '…' ELSE channel_title END,
       CASE WHEN total_views >= 1000000 THEN printf('%.1f', total_views / 1000000.0) || 'M'
            WHEN total_views >= 1000 THEN printf('%.0f', total_views / 1000.0) || 'K'
            ELSE CAST(total_views AS VARCHAR) END
FROM {leaderboard} l WHERE pos <= 8
