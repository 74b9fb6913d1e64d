SELECT
    id_subscriber,
    count(*) AS session_hours,
    count(*) FILTER (hacked) AS flagged_session_hours,
    count(DISTINCT hour_start::DATE) FILTER (hacked) AS flagged_days,
    min(date_hacked) FILTER (hacked) AS first_hacked,
    max(date_hacked) FILTER (hacked) AS last_hacked,
    sum(traffic) FILTER (hacked) AS flagged_traffic,
    max(up_down_ratio) AS peak_ratio,
    max(streak) AS longest_streak
FROM scored_session_hours
GROUP BY ALL
HAVING bool_or(hacked)
