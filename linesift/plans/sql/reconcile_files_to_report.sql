WITH judged AS (
    SELECT
        file_name, up_tx + down_tx AS traffic,
        sum(up_tx) OVER same_hour / coalesce(nullif(sum(down_tx) OVER same_hour, 0), 1) > 0.924
            AS flagged,
        id_subscriber IN (SELECT id_subscriber FROM line_owners WHERE id_subscriber IS NOT NULL)
            AS owned
    FROM clean_file_records
    WINDOW same_hour AS (
        PARTITION BY id_subscriber, date_trunc('hour', turn_on), id_session, id_psx
    )
), usable AS (
    SELECT
        file_name,
        count(*) AS usable,
        count(*) FILTER (NOT flagged) AS unflagged,
        count(*) FILTER (flagged AND NOT owned) AS unattributed,
        count(*) FILTER (flagged AND owned) AS reported,
        sum(traffic) FILTER (flagged AND owned) AS reported_traffic
    FROM judged
    GROUP BY ALL
), raw AS (
    SELECT
        file_name,
        count(*) AS records,
        count(*) FILTER (id_session IS NULL OR id_subscriber IS NULL) AS bad_ids
    FROM read_session_files
    GROUP BY ALL
)
SELECT
    file_name, records, bad_ids,
    records - bad_ids - coalesce(usable.usable, 0) AS bad_starts,
    coalesce(unflagged, 0) AS unflagged,
    coalesce(unattributed, 0) AS unattributed,
    coalesce(reported, 0) AS reported,
    coalesce(reported_traffic, 0) AS reported_traffic
FROM raw
LEFT JOIN usable USING (file_name)
