SELECT make_timestamp(epoch_us("window"."start")) AS window_start, make_timestamp(epoch_us("window"."end")) AS window_end,
       action_type, max(batch_id) AS batch_id, arg_max("count", (batch_id, "count")) AS "count"
FROM window_updates GROUP BY ALL
