SELECT niche, run_at, tutorial_count, tutorial_avg, other_avg,
       COALESCE(tutorial_count >= 5 AND other_avg IS NOT NULL AND tutorial_avg > other_avg * 1.1, false) AS fires,
       CASE WHEN other_avg IS NOT NULL THEN tutorial_avg / greatest(other_avg, 0.01) END AS lift
FROM (
  SELECT niche, run_at,
         count(*) FILTER (WHERE tut) AS tutorial_count,
         sum(h) FILTER (WHERE tut) / count(*) FILTER (WHERE tut) / 100.0 AS tutorial_avg,
         sum(h) FILTER (WHERE NOT tut) / count(*) FILTER (WHERE NOT tut) / 100.0 AS other_avg
  FROM (SELECT niche, run_at, CAST(round(engagement_rate * 100) AS BIGINT) AS h,
               COALESCE(regexp_matches(lower(title), 'tutorial|how to|guide|step'), false) AS tut
        FROM {analyzed} a) x
  GROUP BY niche, run_at) g
