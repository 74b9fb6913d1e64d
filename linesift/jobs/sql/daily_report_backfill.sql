SELECT
    session_day,
    count(*) AS report_rows,
    count(DISTINCT id) AS subscribers,
    count(DISTINCT uid) AS clients,
    sum(traffic) AS traffic
FROM sustained_findings
GROUP BY ALL
