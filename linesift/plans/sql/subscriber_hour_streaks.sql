WITH flagged AS (
    SELECT *, up_tx / if(down_tx = 0, 1, down_tx) AS up_down_ratio, up_down_ratio > 0.924 AS hacked
    FROM subscriber_hour_totals
), runs AS (
    SELECT
        *,
        hour_start
            - to_hours(row_number() OVER (PARTITION BY id_subscriber, hacked ORDER BY hour_start)) AS run
    FROM flagged
)
SELECT
    * EXCLUDE (run),
    if(hacked, count(*) OVER (PARTITION BY id_subscriber, hacked, run ORDER BY hour_start), 0) AS streak,
    if(hacked, count(*) OVER (PARTITION BY id_subscriber, hacked, run), 0) AS run_hours
FROM runs
