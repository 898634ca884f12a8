-- needs: silver
SELECT CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_revenue,
  CAST(sum(total_amount) AS DOUBLE) / NULLIF(count(total_amount), 0) AS avg_revenue,
  CAST(sum(fare_amount) AS DOUBLE) / NULLIF(count(fare_amount), 0) AS avg_fare,
  CAST(sum(tip_amount) AS DOUBLE) / NULLIF(count(tip_amount), 0) AS avg_tip
FROM silver
