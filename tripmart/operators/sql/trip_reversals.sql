-- needs: bronze_trips
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
  CAST(sum(reversals) AS BIGINT) AS reversal_rows,
  CAST(sum(least(reversals, originals)) AS BIGINT) AS matched_reversals,
  CAST(sum(least(reversals, originals) * CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(14,2))) AS DECIMAL(24,2))
    AS reversed_amount
FROM (
  SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, ratecode_id,
    store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type,
    abs(fare_amount) AS fare_amount, abs(extra) AS extra, abs(mta_tax) AS mta_tax, abs(tip_amount) AS tip_amount,
    abs(tolls_amount) AS tolls_amount, abs(improvement_surcharge) AS improvement_surcharge,
    abs(total_amount) AS total_amount, abs(congestion_surcharge) AS congestion_surcharge,
    abs(airport_fee) AS airport_fee, abs(cbd_congestion_fee) AS cbd_congestion_fee,
    count(*) FILTER (WHERE total_amount < 0) AS reversals,
    count(*) FILTER (WHERE total_amount > 0) AS originals
  FROM bronze_trips
  WHERE (total_amount < 0 AND coalesce(fare_amount <= 0, true) AND coalesce(extra <= 0, true)
         AND coalesce(mta_tax <= 0, true) AND coalesce(tip_amount <= 0, true) AND coalesce(tolls_amount <= 0, true)
         AND coalesce(improvement_surcharge <= 0, true) AND coalesce(congestion_surcharge <= 0, true)
         AND coalesce(airport_fee <= 0, true) AND coalesce(cbd_congestion_fee <= 0, true))
     OR (total_amount > 0 AND coalesce(fare_amount >= 0, true) AND coalesce(extra >= 0, true)
         AND coalesce(mta_tax >= 0, true) AND coalesce(tip_amount >= 0, true) AND coalesce(tolls_amount >= 0, true)
         AND coalesce(improvement_surcharge >= 0, true) AND coalesce(congestion_surcharge >= 0, true)
         AND coalesce(airport_fee >= 0, true) AND coalesce(cbd_congestion_fee >= 0, true))
  GROUP BY ALL
) AS k
WHERE reversals > 0
GROUP BY 1
