SELECT listed.id AS id_subscriber, count(raw.id_subscriber) AS raw_records
FROM (SELECT DISTINCT id FROM watchlist WHERE id IS NOT NULL) AS listed
LEFT JOIN session_records AS raw ON raw.id_subscriber = listed.id
WHERE listed.id NOT IN (SELECT id_subscriber FROM clean_session_records)
GROUP BY listed.id
