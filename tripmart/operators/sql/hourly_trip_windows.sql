-- needs: silver
SELECT date_trunc('hour', pickup_datetime) AS window_start,
  date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
  CAST(count(*) AS BIGINT) AS total_trips, CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_revenue
FROM silver GROUP BY 1, 2
