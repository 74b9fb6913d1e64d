WITH files AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS content, min(received_at) AS received_at
    FROM session_file_lines
    GROUP BY ALL
    HAVING count(*) FILTER (line_text <> '') >= 2
)
SELECT
    file_name,
    first_value(file_name) OVER (PARTITION BY content ORDER BY received_at, file_name) AS original_name,
    len(content) AS lines
FROM files
QUALIFY file_name <> original_name
