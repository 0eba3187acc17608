(
  SELECT niche, run_at, CAST(pos AS INTEGER) AS pos, word, cnt AS count
  FROM (
    SELECT *, row_number() OVER (PARTITION BY niche, run_at ORDER BY cnt DESC, first_seen) AS pos
    FROM (
      SELECT niche, run_at, word, count(*) AS cnt, min((-view_count, video_id, token_pos)) AS first_seen
      FROM {tokens} t
      GROUP BY niche, run_at, word) c) r
  WHERE pos <= 20
)
