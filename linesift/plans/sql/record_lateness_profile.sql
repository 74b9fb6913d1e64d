WITH delays AS (
    SELECT id_psx, floor((epoch_us(received_at) - epoch_us(turn_on)) / 1e6)::BIGINT AS delay
    FROM clean_session_records
), ranked AS (
    SELECT
        *,
        100 * count(*) OVER (PARTITION BY id_psx ORDER BY delay)
            // count(*) OVER (PARTITION BY id_psx) AS percent_reached
    FROM delays
)
SELECT
    id_psx,
    count(*) AS records,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 21600) AS late,
    min(delay) FILTER (percent_reached >= 50) AS p50_delay,
    min(delay) FILTER (percent_reached >= 95) AS p95_delay,
    min(delay) FILTER (percent_reached >= 99) AS p99_delay,
    max(delay) AS max_delay
FROM ranked
GROUP BY ALL
