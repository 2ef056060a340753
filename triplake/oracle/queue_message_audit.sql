-- Every message classified as malformed, a repeated delivery, or ok.
WITH env0 AS (
  SELECT msg_offset, value, CASE WHEN json_valid(value) THEN value END AS jtext
  FROM queue_messages
),
env AS (
  SELECT msg_offset, jtext AS value,
         coalesce(json_type(CAST(jtext AS JSON)) = 'OBJECT'
           AND json_type(CAST(jtext AS JSON), '$.dataset') IS NOT NULL
           AND json_type(CAST(jtext AS JSON), '$.month') IS NOT NULL
           AND json_type(CAST(jtext AS JSON), '$.batch_id') IS NOT NULL
           AND json_type(CAST(jtext AS JSON), '$.records') = 'ARRAY', false) AS well_formed
  FROM env0
),
parsed AS (
  SELECT msg_offset, well_formed,
    CASE WHEN well_formed THEN json_extract_string(CAST(value AS JSON), '$.dataset') END AS dataset,
    CASE WHEN well_formed THEN json_extract_string(CAST(value AS JSON), '$.month') END AS month,
    CASE WHEN well_formed THEN json_extract_string(CAST(value AS JSON), '$.run_id') END AS run_id,
    CASE WHEN well_formed THEN CAST(json_extract(CAST(value AS JSON), '$.batch_id') AS BIGINT) END AS batch_id,
    CASE WHEN well_formed THEN CAST(json_extract(CAST(value AS JSON), '$.row_count') AS BIGINT) END AS row_count,
    CASE WHEN well_formed THEN CAST(json_array_length(CAST(value AS JSON), '$.records') AS INTEGER) END AS records
  FROM env
)
SELECT msg_offset,
  CASE WHEN json_type(CAST(value AS JSON)) = 'OBJECT' AND json_type(CAST(value AS JSON), '$.run_id') = 'VARCHAR'
       THEN json_extract_string(CAST(value AS JSON), '$.run_id') END AS run_id,
  CASE WHEN json_type(CAST(value AS JSON)) = 'OBJECT' AND json_type(CAST(value AS JSON), '$.batch_id') IN ('UBIGINT', 'BIGINT')
       THEN CAST(json_extract(CAST(value AS JSON), '$.batch_id') AS BIGINT) END AS batch_id,
  CASE WHEN NOT well_formed THEN 'malformed'
       WHEN row_number() OVER (PARTITION BY well_formed,
              CASE WHEN well_formed THEN json_extract_string(CAST(value AS JSON), '$.run_id') END,
              CASE WHEN well_formed THEN json_extract_string(CAST(value AS JSON), '$.dataset') END,
              CASE WHEN well_formed THEN json_extract_string(CAST(value AS JSON), '$.month') END,
              CASE WHEN well_formed THEN CAST(json_extract(CAST(value AS JSON), '$.batch_id') AS BIGINT) END
            ORDER BY msg_offset) > 1 THEN 'duplicate'
       ELSE 'ok' END AS status
FROM env
