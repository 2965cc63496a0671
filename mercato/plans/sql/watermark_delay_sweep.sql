WITH r AS (
  SELECT epoch_us(arrived_at) // 10000000 AS slot, epoch_us(ts) AS t, (epoch_us(ts) // 10000000) * 10000000 + 10000000 AS we_us
  FROM interactions WHERE ts IS NOT NULL),
m AS (SELECT slot, max(t) AS mx FROM r GROUP BY slot),
c AS (SELECT slot, max(mx) OVER (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS seen FROM m),
k AS (SELECT r.*, c.seen - r.we_us AS margin FROM r JOIN c USING (slot)),
d AS (SELECT unnest([10, 30, 60, 120, 300, 600]) AS delay_seconds)
SELECT d.delay_seconds::INTEGER AS delay_seconds, (SELECT count(*) FROM k)::BIGINT AS events,
       count(k.margin)::BIGINT AS dropped,
       count(k.margin) / (SELECT count(*) FROM k) AS dropped_share
FROM d LEFT JOIN k ON k.margin >= d.delay_seconds * 1000000
GROUP BY d.delay_seconds
