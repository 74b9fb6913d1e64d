WITH settings AS (
    SELECT threshold, unnest([1, 2, 3, 6]) AS min_streak
    FROM (SELECT unnest([0.8, 0.924, 0.95, 1, 2]::DOUBLE[]) AS threshold)
)
SELECT
    settings.threshold, min_streak,
    count(id_subscriber) AS session_hours,
    count(DISTINCT id_subscriber) AS subscribers,
    coalesce(sum(traffic), 0) AS traffic
FROM settings
LEFT JOIN streaks_by_threshold AS scored
    ON scored.threshold = settings.threshold AND streak >= min_streak
GROUP BY ALL
