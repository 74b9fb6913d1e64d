SELECT id_subscriber, hour_start, sum(up_tx) AS up_tx, sum(down_tx) AS down_tx
FROM session_hour_rollup
GROUP BY ALL
