-- needs: silver
SELECT
  pickup_location_id AS location_id,
  pickup_borough AS borough,
  pickup_zone AS zone,
  pickup_service_zone AS service_zone,
  CAST(count(*) AS BIGINT) AS total_pickup_trips,
  CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_revenue,
  CAST(sum(fare_amount) AS DOUBLE) / NULLIF(count(fare_amount), 0) AS average_fare,
  CAST(sum(tip_amount) AS DOUBLE) / NULLIF(count(tip_amount), 0) AS average_tip
FROM silver
GROUP BY 1, 2, 3, 4
