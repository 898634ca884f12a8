-- needs: silver
SELECT pickup_date, vendor_id, CAST(count(*) AS BIGINT) AS total_trips,
  CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_revenue,
  CAST(sum(trip_duration_minutes) AS DOUBLE) / NULLIF(count(trip_duration_minutes), 0) AS average_duration
FROM silver GROUP BY 1, 2
