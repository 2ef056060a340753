-- Rows per monthly source file.
SELECT 'yellow' AS dataset, source_month AS month, count(*) AS rows
FROM trip_records
GROUP BY source_month
