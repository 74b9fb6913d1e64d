SELECT
    turn_on::DATE AS session_day, id_psx,
    count(*) AS records,
    count(DISTINCT file_name) AS source_files,
    sum(up_tx) AS up_tx, sum(down_tx) AS down_tx
FROM old_and_new_records
GROUP BY ALL
