SELECT id_psx, hour_start, count(*) AS records, sum(up_tx) AS up_tx, sum(down_tx) AS down_tx
FROM (SELECT *, date_trunc('hour', turn_on) AS hour_start FROM clean_session_records)
WHERE received_at < hour_start + INTERVAL 7 HOURS
GROUP BY ALL
