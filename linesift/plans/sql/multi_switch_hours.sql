WITH homes AS (
    SELECT id_subscriber, id_psx AS home_psx
    FROM session_hour_rollup
    GROUP BY id_subscriber, id_psx
    QUALIFY row_number() OVER (PARTITION BY id_subscriber ORDER BY count(*) DESC, id_psx) = 1
)
SELECT
    id_subscriber, hour_start,
    count(DISTINCT id_psx) AS switches,
    count(DISTINCT id_session) AS sessions,
    home_psx,
    sum(traffic) FILTER (id_psx <> home_psx) AS away_traffic,
    count(*) FILTER (id_psx <> home_psx AND hacked) AS away_flagged
FROM scored_session_hours
JOIN homes USING (id_subscriber)
GROUP BY ALL
HAVING switches > 1 AND sessions > 1
