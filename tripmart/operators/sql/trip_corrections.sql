-- needs: silver_zones
SELECT pickup_date,
  CAST(coalesce(sum(originals) FILTER (WHERE cleaned), 0) AS BIGINT) AS old_trips,
  CAST(sum(originals * amount) FILTER (WHERE cleaned AND originals > 0) AS DECIMAL(24,2)) AS old_revenue,
  CAST(coalesce(sum(corrected) FILTER (WHERE cleaned), 0) AS BIGINT) AS new_trips,
  CAST(sum(corrected * amount) FILTER (WHERE cleaned AND corrected > 0) AS DECIMAL(24,2)) AS new_revenue,
  CAST(sum(reversals - least(originals, reversals)) AS BIGINT) AS unmatched_reversals
FROM (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    coalesce(tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance > 0 AND NOT isnan(trip_distance), false)
      AND coalesce(PULocationID IN (SELECT location_id FROM silver_zones), false)
      AND coalesce(DOLocationID IN (SELECT location_id FROM silver_zones), false) AS cleaned,
    CAST(CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS VARCHAR) AS DECIMAL(14,2)) AS amount,
    count(*) FILTER (WHERE kind = 'original') AS originals,
    count(*) FILTER (WHERE kind = 'reversal') AS reversals,
    originals - least(originals, reversals) + count(*) FILTER (WHERE kind = 'new') AS corrected
  FROM (
    SELECT kind, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
      store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
      fare_amount * sign + 0.0::DOUBLE AS fare_amount, extra * sign + 0.0::DOUBLE AS extra, mta_tax * sign + 0.0::DOUBLE AS mta_tax,
      tip_amount * sign + 0.0::DOUBLE AS tip_amount, tolls_amount * sign + 0.0::DOUBLE AS tolls_amount,
      improvement_surcharge * sign + 0.0::DOUBLE AS improvement_surcharge, total_amount * sign + 0.0::DOUBLE AS total_amount,
      congestion_surcharge * sign + 0.0::DOUBLE AS congestion_surcharge, Airport_fee * sign + 0.0::DOUBLE AS airport_fee,
      cbd_congestion_fee * sign + 0.0::DOUBLE AS cbd_congestion_fee
    FROM (
      SELECT 'original' AS kind, 1 AS sign, * FROM taxi_trips
      UNION ALL BY NAME
      SELECT CASE WHEN total_amount < 0 THEN 'reversal' ELSE 'new' END AS kind,
        CASE WHEN total_amount < 0 THEN -1 ELSE 1 END AS sign, * FROM taxi_trip_corrections
    ) AS sent
  ) AS records
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
    store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
) AS groups
GROUP BY 1
