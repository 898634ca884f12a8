-- needs: bronze_trips, silver_zones
SELECT b.*,
  pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
  dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM bronze_trips b
JOIN silver_zones pz ON b.pickup_location_id = pz.location_id
JOIN silver_zones dz ON b.dropoff_location_id = dz.location_id
WHERE b.dropoff_datetime > b.pickup_datetime AND b.trip_distance > 0
