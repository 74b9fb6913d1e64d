WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY id_subscriber) AS own_hours FROM flagged_hours
)
SELECT
    a.id_subscriber AS id_a,
    b.id_subscriber AS id_b,
    count(*) AS shared_hours,
    min(a.own_hours + b.own_hours) - count(*) AS either_hours,
    shared_hours / either_hours AS similarity
FROM sized AS a
JOIN sized AS b ON a.hour_start = b.hour_start AND a.id_subscriber < b.id_subscriber
GROUP BY id_a, id_b
HAVING shared_hours >= 6 AND 5 * shared_hours >= 3 * either_hours
