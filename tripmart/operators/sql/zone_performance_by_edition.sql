-- needs: silver, zones_next
SELECT p.location_id, p.borough, p.zone, p.service_zone, p.total_pickup_trips, d.total_dropoff_trips,
  p.total_revenue, p.average_fare, p.average_tip
FROM (
  SELECT s.pickup_location_id AS location_id, z.borough, z.zone, z.service_zone,
    CAST(count(*) AS BIGINT) AS total_pickup_trips,
    CAST(sum(s.total_amount) AS DECIMAL(24,2)) AS total_revenue,
    CAST(sum(s.fare_amount) AS DOUBLE) / NULLIF(count(s.fare_amount), 0) AS average_fare,
    CAST(sum(s.tip_amount) AS DOUBLE) / NULLIF(count(s.tip_amount), 0) AS average_tip
  FROM silver s
  LEFT JOIN (SELECT * FROM zones_next WHERE location_id IS NOT NULL) z ON s.pickup_location_id = z.location_id
  GROUP BY 1, 2, 3, 4
) p
LEFT JOIN (
  SELECT dropoff_location_id AS location_id, CAST(count(*) AS BIGINT) AS total_dropoff_trips FROM silver GROUP BY 1
) d ON p.location_id = d.location_id
