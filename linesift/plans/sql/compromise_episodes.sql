SELECT
    id_subscriber,
    min(hour_start) AS first_hour,
    arg_min(id_session, streak) AS id_session,
    arg_min(id_psx, streak) AS id_psx,
    max(hour_start) AS last_hour,
    count(*) AS hours,
    sum(up_tx) AS up_tx, sum(down_tx) AS down_tx,
    max(up_down_ratio) AS peak_ratio
FROM streaks_by_threshold
WHERE threshold = 0.924 AND hacked
GROUP BY id_subscriber, island
