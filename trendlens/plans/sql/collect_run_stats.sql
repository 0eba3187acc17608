WITH s AS (SELECT DISTINCT * FROM search_responses),
base AS (
  SELECT niche, run_at, count(DISTINCT keyword_pos) AS keywords_searched,
         count(*) FILTER (WHERE http_status <> 200 OR body IS NULL OR NOT json_valid(body)
                                OR json_type(body) <> 'OBJECT') AS failed_responses
  FROM s GROUP BY niche, run_at),
h AS (SELECT niche, run_at, count(*) AS hits, count(DISTINCT video_id) AS unique_videos FROM {hits} h GROUP BY ALL),
u AS (SELECT DISTINCT h.niche, h.run_at, h.video_id, d.channel_id, d.video_id IS NOT NULL AS detailed
      FROM {hits} h LEFT JOIN {details} d ON d.niche = h.niche AND d.run_at = h.run_at AND d.video_id = h.video_id),
dv AS (SELECT niche, run_at, count(*) FILTER (WHERE detailed) AS detailed_videos FROM u GROUP BY ALL),
ch AS (SELECT x.niche, x.run_at, count(*) AS channels, count(c.channel_id) AS channels_with_stats
       FROM (SELECT DISTINCT niche, run_at, channel_id FROM u WHERE detailed AND channel_id <> '') x
       LEFT JOIN {channels} c ON c.niche = x.niche AND c.run_at = x.run_at AND c.channel_id = x.channel_id
       GROUP BY ALL)
SELECT b.niche, b.run_at, b.keywords_searched, b.failed_responses,
       COALESCE(h.hits, 0) AS hits, COALESCE(h.unique_videos, 0) AS unique_videos,
       COALESCE(dv.detailed_videos, 0) AS detailed_videos, COALESCE(ch.channels, 0) AS channels,
       COALESCE(ch.channels_with_stats, 0) AS channels_with_stats
FROM base b
LEFT JOIN h ON h.niche = b.niche AND h.run_at = b.run_at
LEFT JOIN dv ON dv.niche = b.niche AND dv.run_at = b.run_at
LEFT JOIN ch ON ch.niche = b.niche AND ch.run_at = b.run_at
