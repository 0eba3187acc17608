(
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
                PARTITION BY niche, run_at, video_id
                ORDER BY loaded_at DESC, title DESC NULLS LAST, channel_id DESC NULLS LAST,
                         channel_title DESC NULLS LAST, published_at DESC NULLS LAST,
                         days_since_published DESC NULLS LAST, view_count DESC NULLS LAST,
                         like_count DESC NULLS LAST, comment_count DESC NULLS LAST,
                         thumbnail_url DESC NULLS LAST, subscriber_count DESC NULLS LAST,
                         search_keyword DESC NULLS LAST) AS rn
    FROM video_snapshots) s
  WHERE rn = 1
)
