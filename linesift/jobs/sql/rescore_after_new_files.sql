WITH flagged AS (
    SELECT
        id_subscriber, hour_start, id_session, id_psx,
        up_tx / if(down_tx = 0, 1, down_tx) > 0.924 AS hacked,
        date_diff('hour', lag(hour_start) OVER timeline, hour_start) AS hour_diff
    FROM merge_new_files_into_rollup
    WINDOW timeline AS (PARTITION BY id_subscriber ORDER BY hour_start, id_session, id_psx)
), islands AS (
    SELECT *, count(*) FILTER (hour_diff <> 1 OR NOT hacked) OVER timeline AS island
    FROM flagged
    WINDOW timeline AS (PARTITION BY id_subscriber ORDER BY hour_start, id_session, id_psx)
), rescored AS (
    SELECT
        *,
        count(*) FILTER (hacked)
            OVER (PARTITION BY id_subscriber, island ORDER BY hour_start) AS new_streak
    FROM islands
)
SELECT
    id_subscriber, hour_start, id_session, id_psx, streak AS old_streak, new_streak,
    CASE
        WHEN coalesce(streak, 0) = 0 THEN 'raised'
        WHEN new_streak = 0 THEN 'withdrawn'
        ELSE 'renumbered'
    END AS outcome
FROM rescored
LEFT JOIN scored_session_hours USING (id_subscriber, hour_start, id_session, id_psx)
WHERE new_streak <> coalesce(streak, 0)
