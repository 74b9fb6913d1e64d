WITH line_types AS (
    SELECT DISTINCT id_on_psx AS id_subscriber, type AS listed_type
    FROM subscribers
    JOIN typed_clients ON uid = id_client
)
SELECT
    coalesce(listed_type, '1') AS type,
    isodow(hour_start)::INTEGER AS week_day,
    hour(hour_start)::INTEGER AS hour_of_day,
    count(*) AS session_hours,
    count(*) FILTER (hacked) AS flagged_session_hours,
    sum(up_tx) AS up_tx, sum(down_tx) AS down_tx
FROM scored_session_hours
LEFT JOIN line_types USING (id_subscriber)
GROUP BY ALL
