SELECT
    id_subscriber, hour_start, id_session, id_psx, up_tx, down_tx, traffic, up_down_ratio, hacked,
    hour_diff, streak, streak >= 1 AS hacked_long, turn_on AS date_hacked
FROM streaks_by_threshold
WHERE threshold = 0.924
