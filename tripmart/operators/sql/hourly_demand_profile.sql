-- needs: silver
SELECT is_weekend, pickup_hour, CAST(count(*) AS BIGINT) AS total_trips,
  CAST(sum(trip_duration_minutes) AS DOUBLE) / NULLIF(count(trip_duration_minutes), 0) AS average_duration,
  CAST(sum(total_amount) AS DOUBLE) / NULLIF(count(total_amount), 0) AS average_total
FROM silver GROUP BY 1, 2
