-- The zone lookup with an integer id and space-trimmed names.
SELECT CAST(LocationID AS INTEGER) AS location_id,
       trim(Borough, ' ') AS borough,
       trim(Zone, ' ') AS zone,
       trim(service_zone, ' ') AS service_zone
FROM zone_lookup
