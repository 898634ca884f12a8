-- needs: silver
SELECT
  pickup_date,
  CAST(count(*) AS BIGINT) AS total_trips,
  CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_revenue,
  CAST(sum(fare_amount) AS DOUBLE) / NULLIF(count(fare_amount), 0) AS average_fare,
  CAST(sum(trip_distance) AS DOUBLE) / NULLIF(count(trip_distance), 0) AS average_distance,
  CAST(sum(trip_duration_minutes) AS DOUBLE) / NULLIF(count(trip_duration_minutes), 0) AS average_duration,
  CAST(sum(passenger_count) AS DOUBLE) / NULLIF(count(passenger_count), 0) AS average_passenger
FROM silver
GROUP BY pickup_date
