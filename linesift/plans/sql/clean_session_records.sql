SELECT
    id_session, id_subscriber, id_psx, turn_on,
    coalesce(counts[1], 0) AS up_tx,
    coalesce(counts[2], 0) AS down_tx,
    coalesce(counts[1], 0) + coalesce(counts[2], 0) AS traffic,
    file_name, received_at
FROM parsed_records
WHERE turn_on IS NOT NULL AND id_session IS NOT NULL AND id_subscriber IS NOT NULL
