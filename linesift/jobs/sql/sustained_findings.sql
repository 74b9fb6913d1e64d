-- The rows of the sustained report, each with its day.
SELECT
    id_subscriber AS id, uid, type, id_plan, enabled AS turn_on, hacked, traffic,
    hour_start::DATE AS session_day
FROM streaks_by_threshold
JOIN line_owners USING (id_subscriber)
WHERE threshold = 0.95 AND streak >= 2
