SELECT split_part(file_path, '/', 2) AS topic, archived_at::DATE AS archive_day,
    count(DISTINCT file_path) AS source_files,
    count(DISTINCT file_path) - count(DISTINCT file_path) FILTER (value <> '') AS empty_files,
    count(nullif(value, '')) AS line_count,
    count(DISTINCT nullif(value, '')) AS distinct_lines,
    sum(strlen(value))::BIGINT AS line_bytes
FROM {archived_lines}
GROUP BY ALL
