SELECT niche, run_at, keyword_pos, CAST(rnk AS INTEGER) AS rank, video_id
FROM (SELECT *, row_number() OVER (PARTITION BY niche, run_at, keyword_pos ORDER BY page, response_id, hit_pos) AS rnk
      FROM {hits} h) r
WHERE rnk <= 50
