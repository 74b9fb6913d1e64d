SELECT
    id_subscriber, hour_start, id_session, id_psx, traffic,
    CASE
        WHEN count(id_on_psx) = 0 THEN 'no_subscriber'
        WHEN count(id) = 0 THEN 'no_client'
        ELSE 'no_plan'
    END AS reason
FROM scored_session_hours
LEFT JOIN subscribers ON id_on_psx = id_subscriber
LEFT JOIN client_accounts ON id = id_client
WHERE hacked
GROUP BY ALL
HAVING count(id_plan) = 0
