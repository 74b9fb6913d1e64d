SELECT id_subscriber, hour_start, id_session, id_psx, traffic, up_tx, down_tx, hacked AS anomaly
FROM watched_session_hours
