WITH w AS (SELECT DISTINCT strftime(make_timestamp((epoch_us(ts) // 10000000) * 10000000), '%Y-%m-%dT%H:%M:%S') AS window_start,
       strftime(make_timestamp((epoch_us(ts) // 10000000) * 10000000 + 10000000), '%Y-%m-%dT%H:%M:%S') AS window_end
  FROM interactions WHERE ts IS NOT NULL)
SELECT window_start, window_end,
  'window_' || replace(window_start, ':', '-') || '__' || replace(window_end, ':', '-') AS window_key,
  'window_' || replace(window_start, ':', '-') || '__' || replace(window_end, ':', '-') || '.json' AS file_name
FROM w
