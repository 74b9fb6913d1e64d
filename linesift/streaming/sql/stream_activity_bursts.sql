WITH spaced AS (
    SELECT *, turn_on - lag(turn_on) OVER (PARTITION BY id_subscriber ORDER BY turn_on) AS pause
    FROM clean_session_records
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 90 MINUTES)
            OVER (PARTITION BY id_subscriber ORDER BY turn_on) AS burst
    FROM spaced
), totals AS (
    SELECT
        id_subscriber, min(turn_on) AS first_start, max(turn_on) AS last_start,
        count(*) AS records, sum(up_tx) AS up_tx, sum(down_tx) AS down_tx
    FROM numbered
    GROUP BY id_subscriber, burst
)
SELECT *, up_tx / if(down_tx = 0, 1, down_tx) > 0.924 AS hacked FROM totals
