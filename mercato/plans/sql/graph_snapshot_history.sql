WITH r AS (SELECT * FROM graph_deltas WHERE batch_id <= (SELECT max(batch_id) FROM graph_commits)),
v AS (SELECT id, label, type, min(batch_id) AS fb FROM r WHERE kind = 'vertex' AND id IS NOT NULL GROUP BY ALL),
e AS (SELECT src, dst, action, min(batch_id) AS fb FROM r
      WHERE kind = 'edge' AND src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL)
SELECT c.batch_id, c.committed_at AT TIME ZONE 'UTC' AS committed_at,
       (SELECT count(*) FROM v WHERE fb <= c.batch_id)::BIGINT AS vertex_count,
       (SELECT count(*) FROM e WHERE fb <= c.batch_id)::BIGINT AS edge_count
FROM graph_commits c
