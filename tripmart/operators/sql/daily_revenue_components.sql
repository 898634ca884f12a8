-- needs: silver
SELECT pickup_date,
  CAST(sum(fare_amount) AS DECIMAL(24,2)) AS fare_amount,
  CAST(sum(extra) AS DECIMAL(24,2)) AS extra,
  CAST(sum(mta_tax) AS DECIMAL(24,2)) AS mta_tax,
  CAST(sum(tip_amount) AS DECIMAL(24,2)) AS tip_amount,
  CAST(sum(tolls_amount) AS DECIMAL(24,2)) AS tolls_amount,
  CAST(sum(improvement_surcharge) AS DECIMAL(24,2)) AS improvement_surcharge,
  CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount,
  CAST(sum(congestion_surcharge) AS DECIMAL(24,2)) AS congestion_surcharge,
  CAST(sum(airport_fee) AS DECIMAL(24,2)) AS airport_fee,
  CAST(sum(cbd_congestion_fee) AS DECIMAL(24,2)) AS cbd_congestion_fee
FROM silver GROUP BY 1
