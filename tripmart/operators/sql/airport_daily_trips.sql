-- needs: silver, silver_zones
SELECT pickup_date, pickup_location_id, pickup_zone, CAST(count(*) AS BIGINT) AS total_trips,
  CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_revenue,
  CAST(sum(trip_distance) AS DOUBLE) / NULLIF(count(trip_distance), 0) AS average_distance
FROM silver
WHERE pickup_location_id IN (SELECT location_id FROM silver_zones WHERE service_zone = 'Airports')
GROUP BY 1, 2, 3
