WITH members AS (
    SELECT
        id_plan, id_subscriber, up_tx,
        count(*) OVER (PARTITION BY id_plan) AS peers,
        median(up_tx) OVER (PARTITION BY id_plan) AS plan_median
    FROM (SELECT DISTINCT id_plan, id_subscriber FROM subscriber_directory WHERE id_plan IS NOT NULL)
    JOIN (SELECT id_subscriber, sum(up_tx) AS up_tx FROM clean_session_records GROUP BY ALL)
        USING (id_subscriber)
)
SELECT
    *,
    median(abs(up_tx - plan_median)) OVER (PARTITION BY id_plan) AS plan_mad,
    (up_tx - plan_median) / nullif(plan_mad, 0) AS deviation
FROM members
