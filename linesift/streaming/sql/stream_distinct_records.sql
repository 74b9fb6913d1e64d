SELECT DISTINCT id_session, id_subscriber, id_psx, turn_on, up_tx, down_tx
FROM clean_session_records
