-- The usable records of the files in the drop folder.
WITH parsed AS (
    SELECT
        file_name, id_session, id_subscriber, id_psx,
        try_strptime(
            if(regexp_matches(start_session, pattern), regexp_replace(start_session, pattern, iso_order), NULL),
            '%Y-%m-%d %H:%M:%S'
        ) AS turn_on,
        list_transform([up_tx, down_tx], lambda count_text: if(
            regexp_full_match(count_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(count_text AS DOUBLE)),
            TRY_CAST(count_text AS DOUBLE),
            0
        )) AS counts
    FROM read_session_files
    JOIN date_patterns USING (date_format)
)
SELECT * EXCLUDE (counts), counts[1] AS up_tx, counts[2] AS down_tx
FROM parsed
WHERE turn_on IS NOT NULL AND id_session IS NOT NULL AND id_subscriber IS NOT NULL
