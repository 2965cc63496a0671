SELECT strftime(make_timestamp((epoch_us(ts) // 10000000) * 10000000), '%Y-%m-%dT%H:%M:%S') AS window_start,
       strftime(make_timestamp((epoch_us(ts) // 10000000) * 10000000 + 10000000), '%Y-%m-%dT%H:%M:%S') AS window_end,
       count(*)::BIGINT AS total_actions
FROM interactions WHERE ts IS NOT NULL GROUP BY ALL
