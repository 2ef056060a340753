-- Delay between sending and broker arrival per run, dataset and month.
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
timed AS (
  SELECT p.*, q.broker_ts,
         (epoch_us(q.broker_ts) - epoch_us(TRY_CAST(json_extract_string(CAST(e.value AS JSON), '$.emitted_at') AS TIMESTAMPTZ))) / 1000000.0 AS delay
  FROM parsed p JOIN env e USING (msg_offset) JOIN queue_messages q USING (msg_offset)
  WHERE p.well_formed
)
SELECT run_id, dataset, month, count(*) AS deliveries, count(DISTINCT batch_id) AS batches,
       min(delay) AS min_delay_s, avg(delay) AS avg_delay_s, max(delay) AS max_delay_s
FROM timed
GROUP BY run_id, dataset, month
