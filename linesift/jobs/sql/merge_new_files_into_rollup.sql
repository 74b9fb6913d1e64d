SELECT
    id_subscriber, date_trunc('hour', turn_on) AS hour_start, id_session, id_psx,
    min(turn_on) AS turn_on,
    sum(up_tx) AS up_tx, sum(down_tx) AS down_tx, sum(up_tx + down_tx) AS traffic,
    count(*) AS records,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM old_and_new_records
GROUP BY 1, 2, 3, 4
