-- Every header of every frame, with its cells. \x27 and \x22 are the two quote marks.
SELECT * EXCLUDE (parts), lower(coalesce(parts[1][2:-2], header)) AS name, nullif(parts[2][2:-2], '') AS ticker
FROM (
    SELECT *,
           if(regexp_full_match(regexp_replace(header, '\x27[^\x27]*\x27|\x22[^\x22]*\x22', '""', 'g'),
                                '\(( *"" *,)+( *"")? *\)'),
              regexp_extract_all(header, '\x27[^\x27]*\x27|\x22[^\x22]*\x22'), NULL) AS parts
    FROM (
        SELECT frame_id, 0 AS position, time_header AS header, NULL AS cells FROM vendor_frames
        UNION ALL
        SELECT frame_id, generate_subscripts(series, 1)::INT, unnest(series).header, unnest(series).cells
        FROM vendor_frames
    )
)
