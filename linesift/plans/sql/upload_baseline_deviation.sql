SELECT
    own.id_subscriber, own.hour_start, own.up_tx,
    count(past.up_tx) AS baseline_hours,
    avg(past.up_tx) AS baseline_mean,
    stddev_samp(past.up_tx) AS baseline_sd,
    (own.up_tx - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM subscriber_hour_totals AS own
LEFT JOIN subscriber_hour_totals AS past
    ON past.id_subscriber = own.id_subscriber
    AND past.hour_start < own.hour_start
    AND past.hour_start >= own.hour_start - INTERVAL 168 HOURS
GROUP BY own.id_subscriber, own.hour_start, own.up_tx
