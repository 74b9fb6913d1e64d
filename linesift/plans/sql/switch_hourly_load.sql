WITH usual AS (
    SELECT id_psx, avg(hacked::INTEGER) AS usual_share FROM scored_session_hours GROUP BY ALL
)
SELECT
    id_psx, hour_start,
    count(*) AS session_hours,
    count(DISTINCT id_subscriber) AS subscribers,
    count(*) FILTER (hacked) AS flagged_session_hours,
    sum(up_tx) AS up_tx, sum(down_tx) AS down_tx,
    avg(hacked::INTEGER) / nullif(min(usual_share), 0) AS flag_lift
FROM scored_session_hours
JOIN usual USING (id_psx)
GROUP BY ALL
