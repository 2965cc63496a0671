WITH c AS (
  SELECT (epoch_us(ts) // 3600000000) * 3600000000 AS ws, coalesce(action_type, 'null') AS k, count(*) AS n
  FROM interactions WHERE ts IS NOT NULL GROUP BY ALL),
d AS (
  SELECT strftime(make_timestamp(ws), '%Y-%m-%dT%H:%M:%S') AS window_start,
         strftime(make_timestamp(ws + 3600000000), '%Y-%m-%dT%H:%M:%S') AS window_end,
         '{' || string_agg(to_json(k)::VARCHAR || ':' || n, ',' ORDER BY k) || '}' AS actions,
         sum(n)::BIGINT AS total_actions
  FROM c GROUP BY ws)
SELECT * FROM d
