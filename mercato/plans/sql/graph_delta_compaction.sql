WITH r AS (SELECT * FROM graph_deltas WHERE batch_id <= (SELECT max(batch_id) FROM graph_commits))
SELECT kind, id, label, type, NULL::VARCHAR AS src, NULL::VARCHAR AS dst, NULL::VARCHAR AS action,
       min(batch_id)::BIGINT AS first_batch_id
FROM r WHERE kind = 'vertex' AND id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT kind, NULL, NULL, NULL, src, dst, action, min(batch_id)::BIGINT
FROM r WHERE kind = 'edge' AND src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL
