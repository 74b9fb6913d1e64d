WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY id_session, id_subscriber, id_psx, turn_on, up_tx, down_tx) = 1
            AS is_original
    FROM clean_session_records
)
SELECT
    id_subscriber, date_trunc('hour', turn_on) AS hour_start, id_session, id_psx,
    count(*) AS records,
    sum(traffic) AS traffic,
    sum(up_tx) / coalesce(nullif(sum(down_tx), 0), 1) > 0.924 AS hacked,
    count(*) FILTER (is_original) AS distinct_records,
    sum(traffic) FILTER (is_original) AS distinct_traffic,
    sum(up_tx) FILTER (is_original) / coalesce(nullif(sum(down_tx) FILTER (is_original), 0), 1) > 0.924
        AS distinct_hacked
FROM numbered
GROUP BY ALL
HAVING records > distinct_records
