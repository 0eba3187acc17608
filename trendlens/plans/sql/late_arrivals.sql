SELECT niche, run_at, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(run_at) > 86400000000) AS late_rows,
       max(CAST(trunc((epoch_us(loaded_at) - epoch_us(run_at)) / 1000000) AS BIGINT)) AS max_delay_seconds,
       count(DISTINCT video_id) AS videos
FROM (SELECT DISTINCT * FROM video_snapshots) s
GROUP BY niche, run_at
