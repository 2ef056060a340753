-- Per month with an earlier one and field: null shares, and how far the values moved since that month.
WITH months AS (
  SELECT source_month AS month, lag(source_month) OVER (ORDER BY source_month) AS previous_month
  FROM (SELECT DISTINCT source_month FROM trip_records)
), measures AS (
  UNPIVOT (FROM trip_records) ON trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee
  INTO NAME field VALUE v
), codes AS (
  SELECT source_month, field, v
  FROM (SELECT source_month, VendorID::VARCHAR AS VendorID, passenger_count::VARCHAR AS passenger_count,
      RatecodeID::VARCHAR AS RatecodeID, store_and_fwd_flag, PULocationID::VARCHAR AS PULocationID,
      DOLocationID::VARCHAR AS DOLocationID, payment_type::VARCHAR AS payment_type FROM trip_records)
  UNPIVOT INCLUDE NULLS (v FOR field IN (VendorID, passenger_count, RatecodeID, store_and_fwd_flag, PULocationID,
    DOLocationID, payment_type))
), sizes AS (SELECT source_month, count(*) AS n FROM trip_records GROUP BY ALL
), nulls AS (
  SELECT s.source_month, f.field, s.n,
    CASE WHEN f.code THEN (SELECT count(*) FROM codes c WHERE c.source_month = s.source_month AND c.field = f.field AND c.v IS NULL)
         ELSE s.n - (SELECT count(*) FROM measures m WHERE m.source_month = s.source_month AND m.field = f.field) END AS missing,
    f.code
  FROM sizes s, (SELECT DISTINCT field, true AS code FROM codes UNION ALL
                 SELECT unnest(['trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                   'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'Airport_fee',
                   'cbd_congestion_fee']), false) f
), pairs AS (
  SELECT m.month, a.field, m.previous_month, a.missing / a.n AS null_share, b.missing / b.n AS previous_null_share,
    a.n AS n, b.n AS previous_n, a.n - a.missing AS filled, b.n - b.missing AS previous_filled
  FROM months m JOIN nulls a ON a.source_month = m.month
  JOIN nulls b ON b.source_month = m.previous_month AND b.field = a.field
), code_values AS (
  SELECT p.month, p.field, c.v, count(*) FILTER (c.source_month = p.month) / any_value(p.n)
    - count(*) FILTER (c.source_month = p.previous_month) / any_value(p.previous_n) AS apart
  FROM pairs p JOIN codes c ON c.field = p.field AND c.source_month IN (p.month, p.previous_month)
  GROUP BY ALL
), measure_values AS (
  SELECT p.month, p.field, p.filled, p.previous_filled, m.v,
    count(*) FILTER (m.source_month = p.month) AS now, count(*) FILTER (m.source_month = p.previous_month) AS before
  FROM pairs p JOIN measures m ON m.field = p.field AND m.source_month IN (p.month, p.previous_month)
  WHERE p.filled > 0 AND p.previous_filled > 0
  GROUP BY ALL
), running AS (
  SELECT month, field, abs(sum(now) OVER w / filled - sum(before) OVER w / previous_filled) AS apart
  FROM measure_values WINDOW w AS (PARTITION BY month, field ORDER BY v)
), drifts AS (
  SELECT month, field, sum(abs(apart)) / 2 AS drift FROM code_values GROUP BY ALL
  UNION ALL SELECT month, field, max(apart) FROM running GROUP BY ALL
)
SELECT month, field, previous_month, null_share, previous_null_share, drift
FROM pairs LEFT JOIN drifts USING (month, field)
