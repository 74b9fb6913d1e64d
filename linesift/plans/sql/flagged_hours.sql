SELECT DISTINCT id_subscriber, hour_start FROM scored_session_hours WHERE hacked
