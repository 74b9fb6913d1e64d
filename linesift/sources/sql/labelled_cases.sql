SELECT id_subscriber, case_day AS session_day, bool_or(compromised) AS positive
FROM case_verdicts
WHERE id_subscriber IS NOT NULL AND case_day IS NOT NULL AND compromised IS NOT NULL
GROUP BY ALL
