-- needs: bronze_all, silver_zones
SELECT CAST(date_trunc('month', b.pickup_datetime) AS DATE) AS pickup_month,
  CAST(count(*) AS BIGINT) AS total_trips,
  CAST(sum(CAST(CAST(b.total_amount AS VARCHAR) AS DECIMAL(14,2))) AS DECIMAL(24,2)) AS total_revenue,
  CAST(sum(CAST(CAST(b.fare_amount AS VARCHAR) AS DECIMAL(14,2))) AS DOUBLE) / NULLIF(count(b.fare_amount), 0) AS average_fare,
  CAST(sum(CAST(CAST((epoch_us(b.dropoff_datetime) - epoch_us(b.pickup_datetime) + 300000) // 600000 AS DECIMAL(18,0))
       * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2))) AS DOUBLE) / count(*) AS average_duration
FROM bronze_all b
JOIN silver_zones pz ON b.pickup_location_id = pz.location_id
JOIN silver_zones dz ON b.dropoff_location_id = dz.location_id
WHERE b.dropoff_datetime > b.pickup_datetime AND b.trip_distance > 0
GROUP BY 1
