WITH rules (rule_name, threshold, min_streak) AS (
    VALUES ('default', 0.924::DOUBLE, 1), ('sustained', 0.95::DOUBLE, 2)
), fired AS (
    SELECT DISTINCT rule_name, id_subscriber, hour_start::DATE AS session_day, true AS predicted
    FROM streaks_by_threshold
    JOIN rules USING (threshold)
    WHERE streak >= min_streak
)
SELECT
    rule_name,
    count(*) FILTER (predicted AND positive) AS true_positives,
    count(*) FILTER (predicted AND NOT positive) AS false_positives,
    count(*) FILTER (predicted IS NULL AND positive) AS false_negatives,
    count(*) FILTER (predicted IS NULL AND NOT positive) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_score,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_score
FROM rules
LEFT JOIN labelled_cases ON true
LEFT JOIN fired USING (rule_name, id_subscriber, session_day)
GROUP BY rule_name
