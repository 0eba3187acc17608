(
  SELECT niche, run_at, video_id, view_count, t.pos AS token_pos, t.word
  FROM (
    SELECT niche, run_at, video_id, view_count,
           list_filter(regexp_extract_all(lower(title), '[\p{L}\p{N}_]+'),
                       lambda w: regexp_full_match(w, '[a-z]{3,}')) AS words
    FROM {analyzed} a) x,
  LATERAL (SELECT unnest(words) AS word, generate_subscripts(words, 1) AS pos) t
  WHERE t.word NOT IN (SELECT word FROM stop_words)
)
