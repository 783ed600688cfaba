SELECT frame_id, symbol, generate_subscripts(time_nanos, 1)::INT - 1 AS position,
       unnest(time_nanos) AS nanos, make_timestamp(unnest(time_nanos) // 1000) AS datetime
FROM vendor_frames
