WITH k AS {keywords},
a AS (SELECT niche, run_at, video_id, CAST(round(engagement_rate * 100) AS BIGINT) AS h,
             list_filter(regexp_extract_all(lower(title), '[\p{L}\p{N}_]+'), lambda w: regexp_full_match(w, '[a-z]{3,}')) AS words
      FROM {analyzed} x),
t AS (SELECT niche, run_at, count(*) AS n, sum(h) AS s FROM a GROUP BY ALL),
w AS (SELECT k.niche, k.run_at, k.pos, k.word,
             count(a.video_id) AS videos_with, COALESCE(sum(a.h), 0) AS s_with
      FROM k LEFT JOIN a ON a.niche = k.niche AND a.run_at = k.run_at AND list_contains(a.words, k.word)
      GROUP BY ALL)
SELECT w.niche, w.run_at, w.pos, w.word, w.videos_with,
       CASE WHEN w.videos_with > 0 THEN w.s_with / w.videos_with / 100.0 END AS avg_with,
       CASE WHEN t.n - w.videos_with > 0 THEN (t.s - w.s_with) / (t.n - w.videos_with) / 100.0 END AS avg_without,
       (CASE WHEN w.videos_with > 0 AND t.n > w.videos_with THEN w.s_with / w.videos_with / 100.0 END)
         / greatest(CASE WHEN t.n - w.videos_with > 0 THEN (t.s - w.s_with) / (t.n - w.videos_with) / 100.0 END, 0.01) AS lift
FROM w JOIN t ON t.niche = w.niche AND t.run_at = w.run_at
