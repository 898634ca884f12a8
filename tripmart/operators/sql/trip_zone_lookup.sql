-- needs: silver
SELECT trip_id, pickup_location_id, pickup_borough, pickup_zone, pickup_service_zone,
  dropoff_location_id, dropoff_borough, dropoff_zone, dropoff_service_zone
FROM silver
