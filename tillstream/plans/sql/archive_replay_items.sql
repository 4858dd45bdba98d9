SELECT file_path, line_no, archived_at, {item_fields}, payload IS NULL AS is_corrupt
FROM {archived_lines}
WHERE starts_with(file_path, '/orderitems/') AND value <> ''
