WITH r AS (
  SELECT *, epoch_us(arrived_at) // 10000000 AS slot, (epoch_us(ts) // 10000000) * 10000000 AS ws_us
  FROM interactions WHERE ts IS NOT NULL),
m AS (SELECT slot, max(epoch_us(ts)) AS mx FROM r GROUP BY slot),
c AS (SELECT slot, max(mx) OVER (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 30000000 AS wm_us FROM m),
k AS (SELECT r.*, c.wm_us, coalesce(r.ws_us + 10000000 <= c.wm_us, false) AS dropped FROM r JOIN c USING (slot)),
c2 AS (SELECT ws_us AS ws, coalesce(action_type, 'null') AS kk, count(*) AS n FROM k WHERE NOT dropped GROUP BY ALL)
SELECT strftime(make_timestamp(ws), '%Y-%m-%dT%H:%M:%S') AS window_start,
       strftime(make_timestamp(ws + 10000000), '%Y-%m-%dT%H:%M:%S') AS window_end,
       '{' || string_agg(to_json(kk)::VARCHAR || ':' || n, ',' ORDER BY kk) || '}' AS actions,
       sum(n)::BIGINT AS total_actions
FROM c2 GROUP BY ws
