-- Every combination of line, client, plan and client type that gives report rows.
SELECT
    line.id_on_psx AS id_subscriber,
    client.id AS uid,
    coalesce(typed.type, if(EXISTS (SELECT * FROM typed_clients), '1', '0')) AS type,
    client.id_plan,
    tariff.enabled
FROM subscribers AS line
JOIN client_accounts AS client ON client.id = line.id_client
LEFT JOIN tariff_plans AS tariff ON tariff.id = client.id_plan
LEFT JOIN typed_clients AS typed ON typed.uid = client.id
WHERE client.id_plan IS NOT NULL
