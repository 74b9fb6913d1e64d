-- Errors that differ by no more than floating-point noise are tied.
WITH splits AS (
    SELECT
        id_subscriber,
        hour_start AS change_hour,
        count(*) OVER earlier AS hours_before,
        count(*) OVER later AS hours_after,
        avg(up_tx) OVER earlier AS mean_before,
        avg(up_tx) OVER later AS mean_after,
        hours_before * var_pop(up_tx) OVER earlier + hours_after * var_pop(up_tx) OVER later AS misfit
    FROM subscriber_hour_totals
    WINDOW
        timeline AS (PARTITION BY id_subscriber ORDER BY hour_start),
        earlier AS (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (timeline ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT * EXCLUDE (misfit)
    FROM splits
    WHERE hours_before >= 3 AND hours_after >= 3
    QUALIFY misfit <= min(misfit) OVER (PARTITION BY id_subscriber) * (1 + 1e-14)
)
SELECT * FROM best QUALIFY change_hour = min(change_hour) OVER (PARTITION BY id_subscriber)
