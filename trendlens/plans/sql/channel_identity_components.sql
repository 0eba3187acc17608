WITH RECURSIVE
e AS (SELECT DISTINCT channel_id AS i, channel_title AS t FROM video_snapshots
      WHERE channel_id IS NOT NULL AND channel_id <> '' AND channel_title IS NOT NULL AND channel_title <> ''),
ids AS (SELECT DISTINCT channel_id AS i FROM video_snapshots WHERE channel_id IS NOT NULL AND channel_id <> ''),
reach(src, kind, node) AS (
  SELECT i, 'id', i FROM ids
  UNION
  SELECT r.src, CASE WHEN r.kind = 'id' THEN 'title' ELSE 'id' END,
         CASE WHEN r.kind = 'id' THEN e.t ELSE e.i END
  FROM reach r JOIN e ON (r.kind = 'id' AND e.i = r.node) OR (r.kind = 'title' AND e.t = r.node))
SELECT src AS channel_id,
       min(node) FILTER (WHERE kind = 'id') AS component_id,
       count(DISTINCT node) FILTER (WHERE kind = 'id') AS ids_in_component,
       count(DISTINCT node) FILTER (WHERE kind = 'title') AS titles_in_component
FROM reach
GROUP BY src
