WITH widths AS (
    SELECT file_name, line_no, is_header, if(quote_open, NULL, len(fields))::INT AS width
    FROM session_file_inventory
    JOIN known_switches USING (psx_code)
    JOIN line_fields USING (file_name, delim)
    WHERE file_status = 'malformed'
)
SELECT
    file_name, line_no,
    if(width IS NULL, 'open_quote', 'too_many_fields') AS cause,
    header_fields, width AS line_fields, line_text
FROM widths
JOIN (SELECT file_name, width AS header_fields FROM widths WHERE is_header) USING (file_name)
JOIN session_file_lines USING (file_name, line_no)
WHERE width IS NULL OR width > header_fields
