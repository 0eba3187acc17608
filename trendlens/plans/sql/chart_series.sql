SELECT niche, run_at, 'top_views' AS series, pos,
       CASE WHEN length(title) > 45
            THEN regexp_replace(substr(title, 1, 45), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') || '…'
            ELSE title END AS label, CAST(view_count AS DOUBLE) AS value
FROM {top_views} v
UNION ALL
SELECT niche, run_at, 'top_engagement', pos,
       CASE WHEN length(title) > 45
            THEN regexp_replace(substr(title, 1, 45), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') || '…'
            ELSE title END, engagement_rate
FROM {top_engagement} e
UNION ALL
SELECT niche, run_at, 'keywords', pos, word, CAST(count AS DOUBLE) FROM {keywords} k WHERE pos <= 15
UNION ALL
SELECT niche, run_at, 'channels', pos,
       CASE WHEN length(channel_title) > 30
            THEN regexp_replace(substr(channel_title, 1, 30), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') || '…'
            ELSE channel_title END, CAST(total_views AS DOUBLE)
FROM {leaderboard} l
UNION ALL
SELECT niche, run_at, 'upload_trend', CAST(row_number() OVER (PARTITION BY niche, run_at ORDER BY week_bucket) AS INTEGER),
       label, CAST(upload_count AS DOUBLE)
FROM (SELECT niche, run_at, CAST(floor(days_since_published / 7) AS BIGINT) AS week_bucket,
             CASE WHEN floor(days_since_published / 7) = 0 THEN 'This week'
                  ELSE CAST(CAST(floor(days_since_published / 7) AS BIGINT) AS VARCHAR) || 'w ago' END AS label,
             count(*) AS upload_count
      FROM {analyzed} a WHERE days_since_published <= 90 GROUP BY ALL) u
