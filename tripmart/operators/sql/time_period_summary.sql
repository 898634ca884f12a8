-- needs: silver
SELECT time_period, CAST(count(*) AS BIGINT) AS jumlah_trip,
  CAST(sum(total_amount) AS DECIMAL(24,2)) AS jumlah_revenue,
  CAST(sum(trip_duration_minutes) AS DOUBLE) / NULLIF(count(trip_duration_minutes), 0) AS average_duration_trip
FROM silver GROUP BY 1 ORDER BY 3 DESC NULLS FIRST
