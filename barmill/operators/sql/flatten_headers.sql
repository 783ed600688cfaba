SELECT frame_id, position, name, ticker, count(name) OVER (PARTITION BY frame_id, name) > 1 AS collides
FROM {frame_headers}
