WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([id_a, id_b]) AS id_subscriber, unnest([id_b, id_a]) AS partner
    FROM co_flagged_subscriber_pairs
), reach AS (
    SELECT id_subscriber, partner FROM edges
    UNION
    SELECT reach.id_subscriber, edges.partner
    FROM reach
    JOIN edges ON edges.id_subscriber = reach.partner
)
SELECT
    id_subscriber,
    min(partner) AS group_id,
    count(*) AS group_size,
    links,
    min(first_hour) AS group_first_hour
FROM reach
JOIN (SELECT id_subscriber, count(*) AS links FROM edges GROUP BY ALL) USING (id_subscriber)
JOIN (SELECT id_subscriber AS partner, min(hour_start) AS first_hour FROM flagged_hours GROUP BY ALL)
    USING (partner)
GROUP BY ALL
