SELECT
    id_subscriber, hour_start, id_session, id_psx,
    unnest(['Traffic', 'UpTx', 'DownTx']) AS metric,
    unnest([traffic, up_tx, down_tx]) AS bytes,
    hacked AS anomaly
FROM watched_session_hours
