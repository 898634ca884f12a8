-- needs: zone_pickups, zone_dropoffs
SELECT p.location_id, p.borough, p.zone, p.service_zone, p.total_pickup_trips, d.total_dropoff_trips,
  p.total_revenue, p.average_fare, p.average_tip
FROM zone_pickups p LEFT JOIN zone_dropoffs d ON p.location_id = d.location_id
