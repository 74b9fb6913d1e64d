WITH table_keys (table_name, key_text) AS (
    SELECT 'psx_attrs', psx FROM psx_attrs
    UNION ALL SELECT 'subscribers', id_on_psx::VARCHAR FROM subscribers
    UNION ALL SELECT 'client_accounts', id FROM client_accounts
    UNION ALL SELECT 'tariff_plans', id::VARCHAR FROM tariff_plans
    UNION ALL SELECT 'physical_clients', id FROM physical_clients
    UNION ALL SELECT 'company_clients', uid FROM company_clients
), named_clients (table_name, uid) AS (
    SELECT 'subscribers', id_client FROM subscribers
    UNION ALL SELECT 'physical_clients', id FROM physical_clients
    UNION ALL SELECT 'company_clients', uid FROM company_clients
), offending (table_name, issue, key_text) AS (
    SELECT table_name, 'null_key', '' FROM table_keys WHERE key_text IS NULL
    UNION ALL
    SELECT table_name, 'repeated_key', key_text FROM table_keys
    QUALIFY count(*) OVER (PARTITION BY table_name, key_text) > 1
    UNION ALL
    SELECT table_name, 'unknown_client', uid FROM named_clients ANTI JOIN client_accounts ON id = uid
    UNION ALL
    SELECT 'client_accounts', 'unknown_plan', id_plan::VARCHAR
    FROM client_accounts ANTI JOIN tariff_plans ON tariff_plans.id = id_plan
    UNION ALL
    SELECT 'physical_clients', 'both_types', id
    FROM physical_clients SEMI JOIN company_clients ON uid = id
)
SELECT table_name, issue, key_text, count(*) AS row_count
FROM offending
WHERE key_text IS NOT NULL
GROUP BY ALL
