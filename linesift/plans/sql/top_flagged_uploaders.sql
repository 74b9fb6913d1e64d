WITH uploads AS (
    SELECT
        id_psx, hour_start::DATE AS session_day, id_subscriber,
        sum(up_tx) AS flagged_up, count(*) AS flagged_session_hours
    FROM scored_session_hours
    WHERE hacked
    GROUP BY ALL
)
SELECT
    id_psx, session_day,
    (row_number() OVER (PARTITION BY id_psx, session_day ORDER BY flagged_up DESC, id_subscriber))
        ::INTEGER AS place,
    id_subscriber, flagged_up, flagged_session_hours
FROM uploads
QUALIFY place <= 10
