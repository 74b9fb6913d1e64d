SELECT id_subscriber, hour_start, id_session, id_psx, streak, traffic
FROM streaks_by_threshold
WHERE threshold = 0.95 AND streak >= 2
