SELECT
    id_subscriber, hour_start, id_session, id_psx, uid, type, id_plan, enabled AS plan_enabled, traffic
FROM scored_session_hours
JOIN line_owners USING (id_subscriber)
WHERE hacked
