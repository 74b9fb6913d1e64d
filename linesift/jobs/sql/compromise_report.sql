SELECT id_subscriber AS id, uid, type, id_plan, enabled AS turn_on, hacked, traffic
FROM scored_session_hours
JOIN line_owners USING (id_subscriber)
WHERE hacked
