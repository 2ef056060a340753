-- Lookup ids listed more than once and names shared by several ids.
WITH zones AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id,
         trim(Borough, ' ') AS borough,
         trim(Zone, ' ') AS zone,
         trim(service_zone, ' ') AS service_zone
  FROM zone_lookup
)
SELECT 'repeated_id' AS kind, CAST(location_id AS VARCHAR) AS subject, count(*) AS rows
FROM zones GROUP BY location_id HAVING count(*) > 1
UNION ALL
SELECT 'shared_name' AS kind, coalesce(borough, '') || ' / ' || coalesce(zone, '') AS subject,
       count(DISTINCT location_id) AS rows
FROM zones GROUP BY borough, zone HAVING count(DISTINCT location_id) >= 2
