-- Queue message numbering of the rows of 2025-07 then 2025-08 (chunk 5000, message 1000).
WITH indexed AS (
  SELECT source_month, source_row,
         row_number() OVER (PARTITION BY source_month ORDER BY source_row) - 1 AS i
  FROM trip_records WHERE source_month IN ('2025-07', '2025-08')
),
per_month AS (
  SELECT source_month,
         CASE source_month WHEN '2025-07' THEN 1 ELSE 2 END AS ord,
         (count(*) // 5000) * 5 + (count(*) % 5000 + 999) // 1000 AS msgs
  FROM indexed GROUP BY source_month
),
bases AS (
  SELECT source_month,
         coalesce(sum(msgs) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
  FROM per_month
)
SELECT
  x.source_month,
  x.source_row,
  CAST(x.i AS BIGINT) AS row_index,
  CAST(b.b + (x.i // 5000) * 5 + (x.i % 5000) // 1000 + 1 AS BIGINT) AS batch_id,
  CAST((x.i // 5000) * 5000 + ((x.i % 5000) // 1000) * 1000 AS BIGINT) AS offset,
  CAST(x.i - ((x.i // 5000) * 5000 + ((x.i % 5000) // 1000) * 1000) AS BIGINT) AS position
FROM indexed x JOIN bases b USING (source_month)
