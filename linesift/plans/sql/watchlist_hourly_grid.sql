WITH grid AS (
    SELECT id_subscriber, midnight + to_hours(unnest(range(24))) AS hour_start
    FROM (
        SELECT DISTINCT id_subscriber, hour_start::DATE::TIMESTAMP AS midnight
        FROM watched_session_hours
    )
)
SELECT
    id_subscriber, hour_start,
    count(id_session) AS session_hours,
    count(*) FILTER (hacked) AS anomalies,
    coalesce(sum(up_tx), 0) AS up_tx,
    coalesce(sum(down_tx), 0) AS down_tx,
    coalesce(sum(traffic), 0) AS traffic
FROM grid
LEFT JOIN watched_session_hours USING (id_subscriber, hour_start)
GROUP BY ALL
