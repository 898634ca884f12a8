-- needs: silver
SELECT pickup_borough, dropoff_borough, CAST(count(*) AS BIGINT) AS total_trips,
  CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_revenue,
  CAST(sum(trip_distance) AS DOUBLE) / NULLIF(count(trip_distance), 0) AS average_distance
FROM silver GROUP BY 1, 2
