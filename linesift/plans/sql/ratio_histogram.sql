WITH bins AS (
    SELECT
        id_psx,
        CASE
            WHEN up_down_ratio < 0 THEN -1
            WHEN up_down_ratio >= 2 THEN 40
            ELSE floor(up_down_ratio * 20)
        END::INTEGER AS ratio_bin,
        count(*) AS session_hours,
        sum(traffic) AS traffic
    FROM scored_session_hours
    GROUP BY ALL
)
SELECT
    *,
    sum(session_hours) OVER (PARTITION BY id_psx ORDER BY ratio_bin DESC)
        / sum(session_hours) OVER (PARTITION BY id_psx) AS share_from_here
FROM bins
