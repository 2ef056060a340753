-- The delivery that lands for each batch key of the run: the last one.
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
),
start AS (SELECT min(ack_offset) AS s FROM publish_log WHERE run_id = 'c3a9e1f07b2d4c58a6e0f19d2b7c4e35'),
accepted AS (SELECT p.* FROM parsed p, start WHERE p.msg_offset >= start.s),
of_run AS (SELECT * FROM accepted WHERE well_formed AND run_id = 'c3a9e1f07b2d4c58a6e0f19d2b7c4e35')
SELECT dataset, month, batch_id, max(msg_offset) AS msg_offset, count(*) AS deliveries,
       arg_max(records, msg_offset) AS records
FROM of_run
GROUP BY dataset, month, batch_id
