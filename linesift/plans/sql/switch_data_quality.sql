SELECT
    psx_code, id_psx,
    count(*) AS records,
    count(*) FILTER (id_session IS NULL) AS null_sessions,
    count(*) FILTER (id_subscriber IS NULL) AS null_subscribers,
    if(id_psx IS NULL, NULL, count(*) FILTER (turn_on IS NULL)) AS bad_starts,
    count(*) FILTER (counts[1] IS NULL OR counts[2] IS NULL) AS bad_counts,
    count(*) FILTER (counts[1] < 0 OR counts[2] < 0) AS negative_counts,
    count(turn_on) FILTER (id_session IS NOT NULL AND id_subscriber IS NOT NULL) AS kept
FROM parsed_records
GROUP BY psx_code, id_psx
