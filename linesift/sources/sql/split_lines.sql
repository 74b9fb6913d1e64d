-- Every filled line read under every delimiter, and whether its file is malformed under it.
SELECT
    file_name, delim, line.is_header,
    bool_or(line.quote_open OR len(line.fields) > len(head.fields))
        OVER (PARTITION BY file_name, delim) AS malformed,
    line.fields[list_position(head.fields, 'IdSession')] AS id_session,
    line.fields[list_position(head.fields, 'IdSubscriber')] AS id_subscriber,
    line.fields[list_position(head.fields, 'StartSession')] AS start_session,
    line.fields[list_position(head.fields, 'UpTx')] AS up_tx,
    line.fields[list_position(head.fields, 'DownTx')] AS down_tx
FROM line_fields AS line
JOIN (SELECT * FROM line_fields WHERE is_header) AS head USING (file_name, delim)
