WITH cur AS (
  SELECT epoch_us("window"."start") AS ws, epoch_us("window"."end") AS we, coalesce(action_type, 'null') AS k,
         arg_max("count", (batch_id, "count")) AS n, max(batch_id) AS b
  FROM window_updates GROUP BY "window"."start", "window"."end", action_type),
kk AS (SELECT ws, we, k, sum(n) AS n, max(b) AS b FROM cur GROUP BY ALL),
d AS (
  SELECT strftime(make_timestamp(ws), '%Y-%m-%dT%H:%M:%S') AS window_start,
         strftime(make_timestamp(we), '%Y-%m-%dT%H:%M:%S') AS window_end,
         '{' || string_agg(to_json(k)::VARCHAR || ':' || n, ',' ORDER BY k) || '}' AS actions,
         sum(n)::BIGINT AS total_actions, max(b)::BIGINT AS last_batch_id
  FROM kk GROUP BY ws, we)
SELECT 'window_' || replace(window_start, ':', '-') || '__' || replace(window_end, ':', '-') AS window_key, * FROM d
