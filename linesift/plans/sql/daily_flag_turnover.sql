WITH days AS (
    SELECT id_subscriber, hour_start::DATE AS session_day, bool_or(hacked) AS hacked
    FROM scored_session_hours
    GROUP BY ALL
), compared AS (
    SELECT *, session_day - (
        SELECT max(past.session_day) FROM days AS past
        WHERE past.hacked AND past.id_subscriber = days.id_subscriber
            AND past.session_day < days.session_day
    ) AS days_since_flag
    FROM days
), cleared AS (
    SELECT id_subscriber, session_day + 1 AS cleared_on FROM days WHERE hacked
    EXCEPT
    SELECT id_subscriber, session_day FROM days WHERE hacked
)
SELECT
    session_day,
    count(*) AS active,
    count(*) FILTER (hacked) AS flagged,
    count(*) FILTER (hacked AND days_since_flag IS NULL) AS first_time,
    count(*) FILTER (hacked AND days_since_flag = 1) AS continuing,
    count(*) FILTER (hacked AND days_since_flag > 1) AS relapsed,
    (SELECT count(*) FROM cleared WHERE cleared_on = session_day) AS cleared
FROM compared
GROUP BY session_day
