SELECT id AS uid, 'P' AS type FROM physical_clients
UNION ALL
SELECT uid, 'C' FROM company_clients
