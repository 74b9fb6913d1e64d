WITH RECURSIVE edges AS MATERIALIZED (
    SELECT DISTINCT a.id_on_psx AS line, b.id_on_psx AS partner
    FROM subscribers AS a
    JOIN subscribers AS b ON a.id_client = b.id_client AND a.id_on_psx <> b.id_on_psx
), reach AS (
    SELECT id_on_psx AS line, id_on_psx AS partner FROM subscribers WHERE id_on_psx IS NOT NULL
    UNION
    SELECT reach.line, edges.partner FROM reach JOIN edges ON edges.line = reach.partner
)
SELECT
    line AS id_subscriber,
    min(partner) AS group_id,
    count(DISTINCT partner) AS group_subscribers,
    count(DISTINCT id_client) AS group_clients,
    count(DISTINCT flagged.id_subscriber) AS group_flagged
FROM reach
JOIN subscribers ON id_on_psx = partner
LEFT JOIN (SELECT DISTINCT id_subscriber FROM flagged_hours) AS flagged
    ON flagged.id_subscriber = partner
GROUP BY line
