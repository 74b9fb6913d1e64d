WITH peaks AS (
    SELECT id_subscriber, hour_start::DATE AS session_day, max(up_down_ratio) AS peak
    FROM scored_session_hours
    GROUP BY ALL
), examples AS (
    SELECT session_day < DATE '2024-03-07' AS training, positive, peak
    FROM labelled_cases
    LEFT JOIN peaks USING (id_subscriber, session_day)
), judged AS (
    SELECT
        threshold, training,
        2 * coalesce(peak > threshold AND positive, false)::INTEGER AS hits,
        coalesce(peak > threshold, false)::INTEGER + positive::INTEGER AS stakes
    FROM (SELECT k / 1000 AS threshold FROM range(1, 5001) AS candidates (k))
    LEFT JOIN examples ON true
), scores AS (
    SELECT
        threshold,
        count(*) FILTER (training) AS train_cases,
        count(*) FILTER (NOT training) AS test_cases,
        coalesce(sum(hits) FILTER (training) / nullif(sum(stakes) FILTER (training), 0), 0) AS train_f1,
        coalesce(sum(hits) FILTER (NOT training) / nullif(sum(stakes) FILTER (NOT training), 0), 0)
            AS test_f1
    FROM judged
    GROUP BY threshold
)
SELECT *, (SELECT test_f1 FROM scores WHERE threshold = 0.924) AS default_test_f1
FROM scores
ORDER BY train_f1 DESC, threshold
LIMIT 1
