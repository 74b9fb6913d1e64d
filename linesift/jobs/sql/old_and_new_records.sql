-- The clean records that were loaded, and those of the files in the drop folder.
SELECT file_name, id_session, id_subscriber, id_psx, turn_on, up_tx, down_tx, false AS is_new
FROM clean_session_records
UNION ALL
SELECT *, true FROM clean_file_records
