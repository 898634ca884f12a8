-- needs: silver
SELECT pickup_date, pickup_location_id, CAST(count(*) AS BIGINT) AS total_trips,
  CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_revenue
FROM silver GROUP BY 1, 2
