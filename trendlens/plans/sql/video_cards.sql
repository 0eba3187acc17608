SELECT niche, run_at, video_id, 'https://youtube.com/watch?v=' || video_id AS watch_url,
       CASE WHEN length(title) > 45
            THEN regexp_replace(substr(title, 1, 45), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') || '…'
            ELSE title END AS short_title,
       CASE WHEN view_count >= 1000000 THEN printf('%.1f', view_count / 1000000.0) || 'M'
            WHEN view_count >= 1000 THEN printf('%.0f', view_count / 1000.0) || 'K'
            ELSE CAST(view_count AS VARCHAR) END AS compact_views,
       CASE WHEN CAST(trunc(days_since_published) AS BIGINT) < 1 THEN 'today'
            WHEN CAST(trunc(days_since_published) AS BIGINT) = 1 THEN 'yesterday'
            WHEN CAST(trunc(days_since_published) AS BIGINT) < 30 THEN CAST(CAST(trunc(days_since_published) AS BIGINT) AS VARCHAR) || 'd ago'
            ELSE CAST(CAST(floor(CAST(trunc(days_since_published) AS BIGINT) / 7) AS BIGINT) AS VARCHAR) || 'w ago' END AS age_label,
       CAST(engagement_rate AS VARCHAR) || '% engagement' AS rate_text
FROM {analyzed} a
