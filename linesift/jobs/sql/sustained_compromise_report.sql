SELECT * EXCLUDE (session_day) FROM sustained_findings
