WITH fields AS (
    SELECT frame_id, coalesce(ticker, symbol) AS owner, name, first(cells ORDER BY position) AS cells
    FROM {frame_headers} JOIN vendor_frames USING (frame_id)
    WHERE name IN ('adj close', 'close', 'high', 'low', 'open', 'volume')
    GROUP BY ALL
), long_form AS (
    SELECT frame_id, owner AS symbol, position, datetime, name,
           if(isnan(cells[position + 1]), NULL, cells[position + 1]) AS cell
    FROM fields JOIN {frame_times} USING (frame_id)
    WHERE datetime IS NOT NULL
)
SELECT frame_id, symbol, position, datetime, max(cell) FILTER (name = 'adj close') AS adj_close,
       max(cell) FILTER (name = 'close') AS close, max(cell) FILTER (name = 'high') AS high,
       max(cell) FILTER (name = 'low') AS low, max(cell) FILTER (name = 'open') AS open,
       trunc(max(cell) FILTER (name = 'volume'))::BIGINT AS volume
FROM long_form
GROUP BY ALL
