SELECT frame_id, row_count, missing_fields,
       CASE WHEN row_count = 0 THEN 'empty' WHEN ragged THEN 'ragged'
            WHEN missing_fields != '' THEN 'missing_fields' ELSE 'ok' END AS status
FROM (
    SELECT frame_id, coalesce(len(time_nanos), 0)::INT AS row_count, lengths != [row_count] AS ragged,
           coalesce(array_to_string(list_filter(['close', 'high', 'low', 'open', 'volume'],
                                                lambda field: NOT list_contains(coalesce(names, []), field)), ','), '')
               AS missing_fields
    FROM vendor_frames
    LEFT JOIN (SELECT frame_id, list(name) AS names, list(DISTINCT coalesce(len(cells), 0)) AS lengths
               FROM {frame_headers} WHERE position > 0 GROUP BY ALL) USING (frame_id)
)
