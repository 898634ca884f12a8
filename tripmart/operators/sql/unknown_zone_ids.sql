-- needs: bronze_trips, silver_zones
SELECT role, location_id, CAST(count(*) AS BIGINT) AS raw_rows FROM (
  SELECT 'pickup' AS role, pickup_location_id AS location_id FROM bronze_trips
  UNION ALL
  SELECT 'dropoff' AS role, dropoff_location_id AS location_id FROM bronze_trips) AS t
WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM silver_zones)
GROUP BY 1, 2
