-- Latest modification time of the 2025-08 partition's files, as ISO UTC text.
SELECT strftime(max(modified_at) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00' AS last_update,
       'informational' AS status
FROM bronze_lines
WHERE starts_with(file_path, 'yellow/2025-08/')
