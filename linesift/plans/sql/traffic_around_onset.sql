WITH onsets AS (
    SELECT id_subscriber, min(hour_start) - INTERVAL 1 HOUR AS onset
    FROM scored_session_hours
    WHERE streak = 2
    GROUP BY ALL
), placed AS (
    SELECT *, date_diff('hour', onset, hour_start) AS offset_hours
    FROM scored_session_hours
    JOIN onsets USING (id_subscriber)
)
SELECT
    offsets.offset_hours::INTEGER AS offset_hours,
    count(DISTINCT id_subscriber) AS subscribers,
    count(id_subscriber) AS session_hours,
    count(*) FILTER (hacked) AS flagged_session_hours,
    coalesce(sum(up_tx), 0) AS up_tx,
    coalesce(sum(down_tx), 0) AS down_tx
FROM range(-24, 25) AS offsets (offset_hours)
LEFT JOIN placed USING (offset_hours)
GROUP BY ALL
