SELECT
    id_subscriber, hour_start,
    count(*) OVER past_day AS active_hours,
    sum(up_tx) OVER past_day AS up_24h,
    sum(down_tx) OVER past_day AS down_24h,
    up_24h / if(down_24h = 0, 1, down_24h) AS ratio_24h,
    ratio_24h > 0.924 AS hacked
FROM subscriber_hour_totals
WINDOW past_day AS (
    PARTITION BY id_subscriber ORDER BY hour_start
    RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW
)
