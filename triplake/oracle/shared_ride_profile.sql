-- Shared requests and matches per source month and pickup zone name, over all high-volume trips.
WITH flagged AS (
  SELECT
    source_month AS month,
    trim(Borough, ' ') AS pickup_borough,
    trim(Zone, ' ') AS pickup_zone,
    coalesce(upper(trim(shared_request_flag, ' ')) = 'Y', false) AS requested,
    coalesce(upper(trim(shared_match_flag, ' ')) = 'Y', false) AS matched
  FROM fhvhv_trip_records
  JOIN zone_lookup ON PULocationID = CAST(LocationID AS INTEGER)
)
SELECT
  month, pickup_borough, pickup_zone,
  count(*) AS trips,
  count(*) FILTER (requested) AS shared_requests,
  count(*) FILTER (requested AND matched) AS shared_matches,
  count(*) FILTER (requested AND matched) / nullif(count(*) FILTER (requested), 0) AS match_rate
FROM flagged
GROUP BY ALL
