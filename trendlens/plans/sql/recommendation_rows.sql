(
  SELECT * FROM (
WITH a AS {analyzed},
p AS (
  SELECT niche, run_at,
         count(*) FILTER (WHERE tut) AS tc,
         sum(h) FILTER (WHERE tut) / count(*) FILTER (WHERE tut) / 100.0 AS ta,
         sum(h) FILTER (WHERE NOT tut) / count(*) FILTER (WHERE NOT tut) / 100.0 AS oa,
         count(*) FILTER (WHERE days_since_published <= 30) AS rc,
         sum(view_count) FILTER (WHERE days_since_published <= 30) AS rs
  FROM (SELECT *, COALESCE(regexp_matches(lower(title), 'tutorial|how to|guide|step'), false) AS tut,
               CAST(round(engagement_rate * 100) AS BIGINT) AS h FROM a) x
  GROUP BY niche, run_at),
top AS (SELECT niche, run_at, channel_title, view_count
        FROM (SELECT *, row_number() OVER (PARTITION BY niche, run_at ORDER BY view_count DESC, video_id) AS rn FROM a) t
        WHERE rn = 1),
kw AS (SELECT niche, run_at, string_agg(word, ', ' ORDER BY pos) AS t FROM {keywords} k WHERE pos <= 5 GROUP BY ALL),
q AS (SELECT niche, run_at, quantile_cont(engagement_rate, 0.9) AS p90 FROM a GROUP BY ALL),
o AS (SELECT niche, run_at, title, engagement_rate
      FROM (SELECT a.*, row_number() OVER (PARTITION BY a.niche, a.run_at ORDER BY a.engagement_rate DESC, a.video_id) AS rn
            FROM a JOIN q ON q.niche = a.niche AND q.run_at = a.run_at WHERE a.engagement_rate > q.p90) x
      WHERE rn = 1),
msgs AS (
  SELECT niche, run_at, 1 AS o, 'tutorial' AS rule,
         'Tutorial/how-to videos get ' || printf('%.1f', ta / greatest(oa, 0.01))
           || '× higher engagement — prioritize step-by-step format' AS message
  FROM p WHERE tc >= 5 AND oa IS NOT NULL AND ta > oa * 1.1
  UNION ALL
  SELECT niche, run_at, 2, 'keywords', 'Top title keywords: ' || t || ' — use these in your titles' FROM kw
  UNION ALL
  SELECT niche, run_at, 3, 'top_channel', 'Most-viewed channel: ' || COALESCE(channel_title, '') || ' ('
         || format('{:,}', view_count) || ' views on top video) — analyze their format' FROM top
  UNION ALL
  SELECT niche, run_at, 4, 'recent', 'Videos from last 30 days average ' || format('{:,}', CAST(trunc(rs / rc) AS BIGINT))
         || ' views — publishing frequently keeps you relevant' FROM p WHERE rc > 0
  UNION ALL
  SELECT niche, run_at, 5, 'outlier', 'Highest engagement video: "' || COALESCE(substr(title, 1, 60), '') || '..." ('
         || CAST(engagement_rate AS VARCHAR) || '% engagement rate) — study this format' FROM o)
SELECT niche, run_at, CAST(row_number() OVER (PARTITION BY niche, run_at ORDER BY o) AS INTEGER) AS pos, rule, message
FROM msgs) r
)
