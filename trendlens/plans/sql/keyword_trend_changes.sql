WITH k AS {keywords},
runs AS (SELECT niche, run_at, lag(run_at) OVER (PARTITION BY niche ORDER BY run_at) AS prev_run_at
         FROM (SELECT DISTINCT niche, run_at FROM k) r)
SELECT k.niche, k.run_at, k.pos, k.word, k.count, p.pos AS prev_pos, CAST(p.pos - k.pos AS INTEGER) AS pos_change,
       p.count AS prev_count, p.pos IS NULL AS is_new
FROM k JOIN runs r ON r.niche = k.niche AND r.run_at = k.run_at
LEFT JOIN k p ON p.niche = k.niche AND p.run_at = r.prev_run_at AND p.word = k.word
