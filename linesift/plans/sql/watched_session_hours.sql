SELECT * FROM scored_session_hours WHERE id_subscriber IN (SELECT id FROM watchlist)
