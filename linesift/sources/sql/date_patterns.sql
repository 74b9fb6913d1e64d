-- For each date format, a regular expression for its texts and their rewriting into ISO order.
WITH split AS (
    SELECT DISTINCT
        date_format,
        regexp_extract_all(date_format, '%.|[^%]') AS tokens,
        regexp_extract_all(date_format, '%(.)', 1) AS letters
    FROM psx_attrs
    WHERE date_format IS NOT NULL
)
SELECT
    date_format,
    '^' || array_to_string(list_transform(tokens, lambda token, place: CASE
        WHEN token = '%Y' THEN '([0-9]{4})'
        WHEN length(token) = 1 THEN regexp_escape(token)
        WHEN length(tokens[place - 1]) = 2 OR length(tokens[place + 1]) = 2 THEN '([0-9]{2})'
        ELSE '([0-9]{1,2})'
    END), '') || '$' AS pattern,
    printf(
        '\%d-\%d-\%d \%d:\%d:\%d',
        list_position(letters, 'Y'), list_position(letters, 'm'), list_position(letters, 'd'),
        list_position(letters, 'H'), list_position(letters, 'M'), list_position(letters, 'S')
    ) AS iso_order
FROM split
