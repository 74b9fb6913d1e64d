WITH uses AS (
    SELECT
        id_session, id_subscriber,
        min(turn_on) AS first_start, count(*) AS records, sum(traffic) AS traffic
    FROM clean_session_records
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER (PARTITION BY id_session) AS subscribers,
    row_number() OVER (PARTITION BY id_session ORDER BY first_start, id_subscriber) = 1 AS is_first
FROM uses
QUALIFY subscribers > 1
