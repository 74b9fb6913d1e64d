SELECT
    file_name, psx_code, id_psx, date_format,
    TRY_CAST(regexp_extract(id_session, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS id_session,
    TRY_CAST(regexp_extract(id_subscriber, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS id_subscriber,
    start_session, up_tx, down_tx
FROM session_file_inventory
JOIN known_switches USING (psx_code, id_psx)
JOIN split_lines USING (file_name, delim)
WHERE file_status = 'loaded' AND NOT is_header
