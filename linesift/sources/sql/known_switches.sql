-- The switch codes that are listed exactly once and without a null.
SELECT psx AS psx_code, id AS id_psx, delim, date_format, pattern, iso_order
FROM (SELECT * FROM psx_attrs QUALIFY count(*) OVER (PARTITION BY psx) = 1)
JOIN date_patterns USING (date_format)
WHERE psx <> '' AND id IS NOT NULL AND delim IS NOT NULL
