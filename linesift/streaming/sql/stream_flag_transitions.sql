WITH running AS (
    SELECT DISTINCT
        id_subscriber, hour_start, id_session, id_psx, received_at,
        sum(up_tx) OVER so_far AS up_tx,
        sum(down_tx) OVER so_far AS down_tx
    FROM (SELECT *, date_trunc('hour', turn_on) AS hour_start FROM clean_session_records)
    WINDOW so_far AS (PARTITION BY id_subscriber, hour_start, id_session, id_psx ORDER BY received_at)
), judged AS (
    SELECT *, if(up_tx / if(down_tx = 0, 1, down_tx) > 0.924, 'raised', 'cleared') AS transition
    FROM running
)
SELECT id_subscriber, hour_start, id_session, id_psx, received_at, transition, up_tx, down_tx
FROM judged
QUALIFY transition <> lag(transition, 1, 'cleared')
    OVER (PARTITION BY id_subscriber, hour_start, id_session, id_psx ORDER BY received_at)
