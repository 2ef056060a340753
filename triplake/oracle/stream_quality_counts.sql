-- Quality counts of the run's landed records per dataset and month.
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
of_run AS (SELECT * FROM accepted WHERE well_formed AND run_id = 'c3a9e1f07b2d4c58a6e0f19d2b7c4e35'),
recs AS (
  SELECT l.dataset, l.month, l.batch_id, CAST(r.rec AS JSON) AS j, r.idx - 1 AS record_index
  FROM (
    SELECT o.dataset, o.month, o.batch_id, arg_max(q.value, o.msg_offset) AS value
    FROM of_run o JOIN queue_messages q USING (msg_offset)
    GROUP BY 1, 2, 3
  ) l,
  LATERAL (SELECT unnest(json_extract(CAST(l.value AS JSON), '$.records[*]')) AS rec, generate_subscripts(json_extract(CAST(l.value AS JSON), '$.records[*]'), 1) AS idx) r
)
SELECT dataset, month, count(*) AS rows,
  count(*) FILTER (WHERE (json_type(j, '$.VendorID') IS NOT NULL AND json_type(j, '$.VendorID') <> 'NULL' AND NOT (json_type(j, '$.VendorID') = 'VARCHAR' AND json_extract_string(j, '$.VendorID') = '')) AND (json_type(j, '$.tpep_pickup_datetime') IS NOT NULL AND json_type(j, '$.tpep_pickup_datetime') <> 'NULL' AND NOT (json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND json_extract_string(j, '$.tpep_pickup_datetime') = '')) AND (json_type(j, '$.tpep_dropoff_datetime') IS NOT NULL AND json_type(j, '$.tpep_dropoff_datetime') <> 'NULL' AND NOT (json_type(j, '$.tpep_dropoff_datetime') = 'VARCHAR' AND json_extract_string(j, '$.tpep_dropoff_datetime') = '')) AND (json_type(j, '$.PULocationID') IS NOT NULL AND json_type(j, '$.PULocationID') <> 'NULL' AND NOT (json_type(j, '$.PULocationID') = 'VARCHAR' AND json_extract_string(j, '$.PULocationID') = '')) AND (json_type(j, '$.DOLocationID') IS NOT NULL AND json_type(j, '$.DOLocationID') <> 'NULL' AND NOT (json_type(j, '$.DOLocationID') = 'VARCHAR' AND json_extract_string(j, '$.DOLocationID') = '')) AND (json_type(j, '$.trip_distance') IS NOT NULL AND json_type(j, '$.trip_distance') <> 'NULL' AND NOT (json_type(j, '$.trip_distance') = 'VARCHAR' AND json_extract_string(j, '$.trip_distance') = '')) AND (json_type(j, '$.fare_amount') IS NOT NULL AND json_type(j, '$.fare_amount') <> 'NULL' AND NOT (json_type(j, '$.fare_amount') = 'VARCHAR' AND json_extract_string(j, '$.fare_amount') = '')) AND (json_type(j, '$.total_amount') IS NOT NULL AND json_type(j, '$.total_amount') <> 'NULL' AND NOT (json_type(j, '$.total_amount') = 'VARCHAR' AND json_extract_string(j, '$.total_amount') = ''))) AS complete_rows,
  count(*) FILTER (WHERE (json_type(j, '$.trip_distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.trip_distance') AS DOUBLE)) AND CAST(json_extract(j, '$.trip_distance') AS DOUBLE) >= 0) AND (json_type(j, '$.fare_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.fare_amount') AS DOUBLE)) AND CAST(json_extract(j, '$.fare_amount') AS DOUBLE) >= 0) AND (json_type(j, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.total_amount') AS DOUBLE)) AND CAST(json_extract(j, '$.total_amount') AS DOUBLE) >= 0)) AS amount_valid_rows,
  count(*) FILTER (WHERE (json_type(j, '$.PULocationID') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(j, '$.PULocationID') AS BIGINT) BETWEEN 1 AND 265) AND (json_type(j, '$.DOLocationID') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(j, '$.DOLocationID') AS BIGINT) BETWEEN 1 AND 265)) AS zone_valid_rows,
  count(*) FILTER (WHERE (json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.tpep_pickup_datetime'), '\d{4}-\d{2}-\d{2}(?:[T ](?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:[.,]\d{1,6})?)?)?(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:\.\d{1,6})?)?)?)?)?') AND try_strptime(substr(json_extract_string(j, '$.tpep_pickup_datetime'), 1, 10), '%Y-%m-%d') IS NOT NULL AND substr(json_extract_string(j, '$.tpep_pickup_datetime'), 1, 7) = month)) AS in_month_rows
FROM recs
GROUP BY dataset, month
