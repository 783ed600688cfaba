WITH fields AS (SELECT frame_id, name, cells FROM {frame_headers} WHERE position > 0),
readable AS (
    SELECT frame_id
    FROM fields JOIN vendor_frames USING (frame_id)
    GROUP BY frame_id
    HAVING count(DISTINCT name) = count(*) AND bool_or(name = 'close')
       AND bool_and(coalesce(len(cells) = len(time_nanos), false))
),
series_rows AS (
    SELECT frame_id, position, datetime, max(cells[position + 1]) FILTER (name = 'close') AS close,
           frame_id AS series, (nanos, position) AS place
    FROM {frame_times} JOIN readable USING (frame_id) JOIN fields USING (frame_id)
    WHERE datetime IS NOT NULL
    GROUP BY frame_id, position, nanos, datetime
    HAVING count(if(isnan(cells[position + 1]), NULL, cells[position + 1])) = count(*)
)
SELECT * FROM {curated_indicators}
