-- needs: raw_trips
SELECT CAST(min(trip_id) AS BIGINT) AS first_trip_id, CAST(count(*) AS BIGINT) AS copies,
  tpep_pickup_datetime, total_amount
FROM raw_trips
GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
  store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee
HAVING count(*) >= 2
