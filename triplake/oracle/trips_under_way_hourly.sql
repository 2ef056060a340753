-- Most trips under way at one instant of each hour, counted afresh at every instant at which one begins.
WITH trips AS (
  SELECT 'yellow' AS dataset, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM trip_records
  UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trip_records
  UNION ALL SELECT 'fhv', pickup_datetime, dropOff_datetime FROM fhv_trip_records
  UNION ALL SELECT 'fhvhv', pickup_datetime, dropoff_datetime FROM fhvhv_trip_records
), parts AS (
  SELECT dataset, h AS hour_start, greatest(p, h) AS begins, least(d, h + INTERVAL 1 HOUR) AS ends
  FROM trips, unnest(generate_series(date_trunc('hour', p)::TIMESTAMP, d - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS u(h)
  WHERE datediff('minute', p, d) BETWEEN 1 AND 240
), levels AS (
  SELECT i.dataset, i.hour_start, i.begins, count(*) AS n
  FROM (SELECT DISTINCT dataset, hour_start, begins FROM parts) i
  JOIN parts o ON o.dataset = i.dataset AND o.hour_start = i.hour_start AND o.begins <= i.begins AND o.ends > i.begins
  GROUP BY ALL
), peaks AS (
  SELECT dataset, hour_start, max(n) AS peak_trips, arg_min(begins, (-n, begins)) AS peak_ts FROM levels GROUP BY ALL
), hours AS (
  SELECT dataset, hour_start, sum(epoch_us(ends) - epoch_us(begins)) / 3.6e9 AS vehicle_hours FROM parts GROUP BY ALL
)
SELECT dataset, hour_start, peak_trips, peak_ts, vehicle_hours FROM peaks JOIN hours USING (dataset, hour_start)
