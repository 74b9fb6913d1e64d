SELECT id_on_psx AS id_subscriber, id_client AS uid, id_plan
FROM subscribers
LEFT JOIN client_accounts ON id = id_client
