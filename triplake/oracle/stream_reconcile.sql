-- Per run: acknowledged against arrived batches and rows.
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
acked AS (
  SELECT run_id, dataset, month, batch_id, max(row_count) AS row_count
  FROM publish_log WHERE run_id IS NOT NULL GROUP BY 1, 2, 3, 4
),
starts AS (SELECT run_id, min(ack_offset) AS s FROM publish_log WHERE run_id IS NOT NULL GROUP BY 1),
arrived AS (
  SELECT p.run_id, p.dataset, p.month, p.batch_id, arg_max(p.records, p.msg_offset) AS records
  FROM parsed p JOIN starts st ON p.run_id = st.run_id AND p.msg_offset >= st.s
  WHERE p.well_formed
  GROUP BY 1, 2, 3, 4
),
pub AS (SELECT run_id, count(*) AS pb, CAST(sum(row_count) AS BIGINT) AS pr FROM acked GROUP BY 1),
land AS (SELECT run_id, count(*) AS lb, CAST(sum(records) AS BIGINT) AS lr FROM arrived GROUP BY 1),
miss AS (
  SELECT a.run_id, count(*) AS mb FROM acked a
  WHERE NOT EXISTS (SELECT 1 FROM arrived r WHERE r.run_id = a.run_id AND r.dataset = a.dataset AND r.month = a.month AND r.batch_id = a.batch_id)
  GROUP BY 1
)
SELECT pub.run_id, pub.pb AS published_batches, coalesce(land.lb, 0) AS landed_batches,
  coalesce(miss.mb, 0) AS missing_batches, pub.pr AS published_rows, coalesce(land.lr, 0) AS landed_rows,
  CASE WHEN coalesce(miss.mb, 0) = 0 AND coalesce(land.lb, 0) = pub.pb AND coalesce(land.lr, 0) = pub.pr THEN 'ok' ELSE 'mismatch' END AS status
FROM pub LEFT JOIN land USING (run_id) LEFT JOIN miss USING (run_id)
