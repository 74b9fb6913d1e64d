WITH unknown_files AS (
    SELECT file_name, psx_code FROM session_file_inventory
    WHERE file_status = 'unknown_switch' AND psx_code IS NOT NULL
), best AS (
    SELECT psx_code, delim, date_format, count(*) AS score
    FROM unknown_files
    JOIN split_lines USING (file_name)
    JOIN date_patterns ON regexp_matches(start_session, pattern)
    WHERE NOT malformed AND NOT is_header
        AND try_strptime(regexp_replace(start_session, pattern, iso_order), '%Y-%m-%d %H:%M:%S')
            IS NOT NULL
    GROUP BY psx_code, delim, date_format
    QUALIFY row_number() OVER (PARTITION BY psx_code ORDER BY score DESC, delim, date_format) = 1
)
SELECT psx_code, files, delim, date_format, coalesce(score, 0) AS readable_records
FROM (SELECT psx_code, count(*) AS files FROM unknown_files GROUP BY ALL)
LEFT JOIN best USING (psx_code)
