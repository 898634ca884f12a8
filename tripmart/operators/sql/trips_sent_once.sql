-- needs: raw_trips
SELECT CAST(trip_id AS BIGINT) AS trip_id, tpep_pickup_datetime, PULocationID, total_amount
FROM (
  SELECT *, lag(clock) OVER (
    PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
      store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
      improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee
    ORDER BY trip_id) AS last_clock
  FROM (SELECT *, max(tpep_pickup_datetime) OVER (ORDER BY trip_id) AS clock FROM raw_trips)
)
WHERE last_clock IS NULL OR clock > last_clock + INTERVAL 24 HOUR
