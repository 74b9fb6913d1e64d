SELECT
    id_subscriber,
    'anomalies_' || id_subscriber AS export_name,
    count(*) AS points,
    count(*) FILTER (hacked) AS anomalies,
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    sum(traffic) AS traffic
FROM watched_session_hours
GROUP BY ALL
