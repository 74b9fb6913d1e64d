WITH windowed AS (
    SELECT *, date_trunc('hour', turn_on) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM clean_session_records
    WHERE id_subscriber IN (SELECT id FROM watchlist)
), totals AS (
    SELECT
        id_subscriber, window_start,
        count(*) AS records, sum(up_tx) AS up_tx, sum(down_tx) AS down_tx
    FROM windowed
    GROUP BY ALL
)
SELECT *, up_tx / if(down_tx = 0, 1, down_tx) > 0.924 AS anomaly FROM totals
