-- needs: silver
SELECT pickup_location_id AS location_id, CAST(count(*) AS BIGINT) AS total_pickup_trips,
  CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_revenue
FROM silver GROUP BY 1
