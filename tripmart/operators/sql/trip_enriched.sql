-- needs: silver, zones_next
SELECT s.trip_id, s.pickup_location_id, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  pz.service_zone AS pickup_service_zone, s.dropoff_location_id, dz.borough AS dropoff_borough,
  dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM silver s
LEFT JOIN (SELECT * FROM zones_next WHERE location_id IS NOT NULL) pz ON s.pickup_location_id = pz.location_id
LEFT JOIN (SELECT * FROM zones_next WHERE location_id IS NOT NULL) dz ON s.dropoff_location_id = dz.location_id
