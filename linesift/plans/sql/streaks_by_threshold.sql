-- Every session-hour scored under each threshold that some query uses.
WITH flagged AS (
    SELECT
        *,
        up_tx / if(down_tx = 0, 1, down_tx) AS up_down_ratio,
        up_down_ratio > threshold AS hacked,
        coalesce(date_diff('hour', lag(hour_start) OVER timeline, hour_start), 1) AS hour_diff
    FROM (SELECT *, unnest([0.8, 0.924, 0.95, 1, 2]::DOUBLE[]) AS threshold FROM session_hour_rollup)
    WINDOW timeline AS (PARTITION BY threshold, id_subscriber ORDER BY hour_start, id_session, id_psx)
), islands AS (
    SELECT *, count(*) FILTER (hour_diff <> 1 OR NOT hacked) OVER timeline AS island
    FROM flagged
    WINDOW timeline AS (PARTITION BY threshold, id_subscriber ORDER BY hour_start, id_session, id_psx)
)
SELECT
    *,
    count(*) FILTER (hacked)
        OVER (PARTITION BY threshold, id_subscriber, island ORDER BY hour_start) AS streak
FROM islands
