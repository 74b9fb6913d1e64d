SELECT
    id_client AS uid,
    count(DISTINCT id_on_psx) AS lines,
    count(DISTINCT id_subscriber) AS active_lines,
    count(DISTINCT id_subscriber) FILTER (hacked) AS flagged_lines,
    coalesce(sum(traffic), 0) AS traffic,
    coalesce(sum(traffic) FILTER (hacked), 0) AS flagged_traffic,
    min(date_hacked) FILTER (hacked) AS first_hacked
FROM (SELECT DISTINCT * FROM subscribers WHERE id_client IS NOT NULL AND id_on_psx IS NOT NULL)
LEFT JOIN scored_session_hours ON id_subscriber = id_on_psx
GROUP BY ALL
