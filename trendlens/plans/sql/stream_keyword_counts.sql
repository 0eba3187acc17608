SELECT niche, run_at, word, count(*) AS count
FROM {tokens} t
GROUP BY niche, run_at, word
