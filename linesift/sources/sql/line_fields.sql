-- Every filled line split at every delimiter, and whether it then leaves a quote open.
WITH delimiters AS (
    SELECT DISTINCT
        delim,
        printf('[%s]((?:"(?:[^"]|"")*")?(?:[^"%s][^%s]*)?)', delim, delim, delim) AS field
    FROM psx_attrs
    WHERE delim IS NOT NULL
)
SELECT
    file_name, line_no, is_header, delim,
    NOT regexp_full_match(delim || content, '(?:' || field || ')*') AS quote_open,
    list_transform(
        regexp_extract_all(delim || content, field, 1),
        lambda raw: nullif(if(
            starts_with(raw, '"'),
            replace(regexp_replace(raw, '^"((?:[^"]|"")*)"', '\1'), '""', '"'),
            raw
        ), '')
    ) AS fields
FROM (SELECT * FROM filled_lines WHERE contains(content, '"')), delimiters
UNION ALL
SELECT
    file_name, line_no, is_header, delim, false,
    list_transform(string_split(content, delim), lambda raw: nullif(raw, ''))
FROM (SELECT * FROM filled_lines WHERE NOT contains(content, '"')), delimiters
