-- needs: silver
SELECT pickup_borough, card_trips, total_tip, total_fare,
  CASE WHEN total_fare <> 0 THEN CAST(total_tip AS DOUBLE) / CAST(total_fare AS DOUBLE) END AS tip_rate
FROM (SELECT pickup_borough, CAST(count(*) AS BIGINT) AS card_trips,
        CAST(sum(tip_amount) AS DECIMAL(24,2)) AS total_tip, CAST(sum(fare_amount) AS DECIMAL(24,2)) AS total_fare
      FROM silver WHERE payment_type_id = 1 GROUP BY 1) AS t
