WITH files AS (
    SELECT DISTINCT file_name, nullif(regexp_extract(file_name, '^psx_([^_]*)', 1), '') AS psx_code
    FROM session_file_lines
), sizes AS (
    SELECT file_name, count(*) AS filled FROM filled_lines GROUP BY ALL
)
SELECT
    file_name, psx_code, id_psx,
    CASE
        WHEN contains(file_name, '/') OR right(file_name, 4) NOT IN ('.csv', '.txt')
            OR file_name IN ('psxattrs.csv', 'subscribers.csv') THEN 'ignored'
        WHEN filled IS NULL THEN 'empty'
        WHEN id_psx IS NULL THEN 'unknown_switch'
        WHEN malformed THEN 'malformed'
        WHEN filled = 1 THEN 'header_only'
        ELSE 'loaded'
    END AS file_status,
    if(file_status = 'loaded', filled - 1, 0) AS records
FROM files
LEFT JOIN sizes USING (file_name)
LEFT JOIN known_switches USING (psx_code)
LEFT JOIN (SELECT DISTINCT file_name, delim, malformed FROM split_lines) USING (file_name, delim)
