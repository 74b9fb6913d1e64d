WITH reported AS (
    SELECT id AS id_subscriber, count(*) AS report_rows, count(DISTINCT uid) AS clients
    FROM compromise_report
    GROUP BY ALL
)
SELECT
    id_subscriber, report_rows, clients,
    count(*) AS points, count(*) FILTER (hacked) AS anomalies, sum(traffic) AS traffic
FROM reported
JOIN scored_session_hours USING (id_subscriber)
GROUP BY ALL
