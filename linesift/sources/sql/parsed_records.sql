-- Every loaded record with whatever can be read of its switch, start and byte counts.
SELECT
    raw.*, id_psx,
    try_strptime(
        if(regexp_matches(start_session, pattern), regexp_replace(start_session, pattern, iso_order), NULL),
        '%Y-%m-%d %H:%M:%S'
    ) AS turn_on,
    list_transform([up_tx, down_tx], lambda count_text: if(
        regexp_full_match(count_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(count_text AS DOUBLE)),
        TRY_CAST(count_text AS DOUBLE),
        NULL
    )) AS counts
FROM (SELECT *, regexp_extract(file_name, '^psx_([^_]*)', 1) AS psx_code FROM session_records) AS raw
LEFT JOIN known_switches USING (psx_code)
