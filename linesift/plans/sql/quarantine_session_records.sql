SELECT
    id_session, id_subscriber, start_session, up_tx, down_tx, file_name, received_at,
    CASE
        WHEN id_psx IS NULL THEN 'unknown_switch'
        WHEN id_session IS NULL THEN 'null_session'
        WHEN id_subscriber IS NULL THEN 'null_subscriber'
        WHEN turn_on IS NULL THEN 'bad_start'
    END AS reason
FROM parsed_records
WHERE reason IS NOT NULL
