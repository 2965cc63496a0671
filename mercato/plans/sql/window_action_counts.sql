SELECT make_timestamp((epoch_us(ts) // 10000000) * 10000000) AS window_start, make_timestamp((epoch_us(ts) // 10000000) * 10000000 + 10000000) AS window_end,
       action_type, count(*)::BIGINT AS count
FROM interactions WHERE ts IS NOT NULL GROUP BY ALL
