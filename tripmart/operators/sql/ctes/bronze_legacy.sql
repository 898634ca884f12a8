-- needs:
SELECT
  CAST(row_number() OVER () AS BIGINT) AS trip_id,
  CAST(VendorID AS INTEGER) AS vendor_id,
  tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime,
  CAST(trunc(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END) AS INTEGER) AS passenger_count,
  CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
  CAST(trunc(CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END) AS INTEGER) AS ratecode_id,
  store_and_fwd_flag,
  CAST(PULocationID AS INTEGER) AS pickup_location_id,
  CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
  CAST(payment_type AS INTEGER) AS payment_type,
  CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
  CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
  CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
  CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
  CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
  CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
  CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
  CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
  CASE WHEN isnan(airport_fee) THEN NULL ELSE airport_fee END AS airport_fee,
  CAST(NULL AS DOUBLE) AS cbd_congestion_fee
FROM taxi_trips_legacy
