WITH runs AS (SELECT DISTINCT niche, run_at FROM {analyzed} a),
v AS (SELECT niche, run_at, string_agg('- "' || COALESCE(title, '') || '" by ' || COALESCE(channel_title, '') || ' ('
                                      || format('{:,}', view_count) || ' views)', chr(10) ORDER BY pos) AS t
      FROM {top_views} x GROUP BY ALL),
g AS (SELECT niche, run_at, string_agg('- "' || COALESCE(title, '') || '" by ' || COALESCE(channel_title, '') || ' ('
                                      || CAST(engagement_rate AS VARCHAR) || '% engagement)', chr(10) ORDER BY pos) AS t
      FROM {top_engagement} y GROUP BY ALL),
k AS (SELECT niche, run_at, string_agg(word, ', ' ORDER BY pos) AS t FROM {keywords} z WHERE pos <= 10 GROUP BY ALL)
SELECT r.niche, r.run_at,
       'TOP VIDEOS BY VIEWS:' || chr(10) || COALESCE(v.t, '') || chr(10) || chr(10) || 'MOST ENGAGING VIDEOS:' || chr(10)
         || COALESCE(g.t, '') || chr(10) || chr(10) || 'TRENDING KEYWORDS IN TITLES: ' || COALESCE(k.t, '') AS digest
FROM runs r
LEFT JOIN v ON v.niche = r.niche AND v.run_at = r.run_at
LEFT JOIN g ON g.niche = r.niche AND g.run_at = r.run_at
LEFT JOIN k ON k.niche = r.niche AND k.run_at = r.run_at
