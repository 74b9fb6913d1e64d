SELECT id_subscriber AS id, uid, '0' AS type, id_plan, enabled AS turn_on, hacked, traffic
FROM scored_session_hours
JOIN subscriber_directory USING (id_subscriber)
LEFT JOIN tariff_plans ON tariff_plans.id = id_plan
WHERE hacked AND id_plan IS NOT NULL
