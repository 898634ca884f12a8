-- needs: bronze_trips, cleaned, issues
SELECT b.trip_id, b.pickup_datetime AS tpep_pickup_datetime, b.pickup_location_id AS PULocationID,
  b.dropoff_location_id AS DOLocationID
FROM bronze_trips b
WHERE b.trip_id NOT IN (SELECT trip_id FROM cleaned)
  AND b.trip_id NOT IN (SELECT trip_id FROM issues)
