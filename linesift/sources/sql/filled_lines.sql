-- The lines that are not empty once a leading byte-order mark is gone.
SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
FROM (
    SELECT
        file_name,
        line_no,
        if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS content
    FROM session_file_lines
)
WHERE content <> ''
