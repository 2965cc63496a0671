WITH r AS (
  SELECT *, epoch_us(arrived_at) // 10000000 AS slot, (epoch_us(ts) // 10000000) * 10000000 AS ws_us
  FROM interactions WHERE ts IS NOT NULL),
m AS (SELECT slot, max(epoch_us(ts)) AS mx FROM r GROUP BY slot),
c AS (SELECT slot, max(mx) OVER (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 30000000 AS wm_us FROM m),
k AS (SELECT r.*, c.wm_us, coalesce(r.ws_us + 10000000 <= c.wm_us, false) AS dropped FROM r JOIN c USING (slot))
SELECT make_timestamp(ws_us) AS window_start, action_type, count(*)::BIGINT AS dropped FROM k WHERE dropped GROUP BY ALL
