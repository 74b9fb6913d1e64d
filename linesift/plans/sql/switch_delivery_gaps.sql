SELECT
    id_psx,
    lag(received_at) OVER (PARTITION BY id_psx ORDER BY received_at) AS silent_from,
    received_at AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS gap_seconds,
    count(*) AS records_on_return
FROM parsed_records
WHERE id_psx IS NOT NULL
GROUP BY id_psx, received_at
QUALIFY silent_until > silent_from + INTERVAL 3 HOURS
