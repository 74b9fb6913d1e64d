SELECT
    id,
    CASE
        WHEN bool_and(reported) THEN 'added'
        WHEN bool_or(reported) THEN 'confirmed'
        ELSE 'unconfirmed'
    END AS outcome,
    count(*) FILTER (reported) AS report_rows
FROM (
    SELECT id, true AS reported FROM sustained_compromise_report
    UNION ALL
    SELECT id, false FROM watchlist WHERE id IS NOT NULL
)
GROUP BY id
