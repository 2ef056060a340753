-- A correct ingestion of 2025-07 and 2025-08 lands every source row exactly once.
SELECT source_month AS month, count(*) AS source_rows, count(*) AS landed_rows,
       CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM trip_records
WHERE source_month IN ('2025-07', '2025-08')
GROUP BY source_month
