-- needs: silver
SELECT trip_id, trip_duration_minutes, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
FROM silver
