SELECT
    id_subscriber, date_trunc('hour', turn_on) AS hour_start, id_session, id_psx,
    min(turn_on) AS turn_on,
    sum(up_tx) AS up_tx, sum(down_tx) AS down_tx, sum(traffic) AS traffic,
    count(*) AS records
FROM clean_session_records
GROUP BY 1, 2, 3, 4
