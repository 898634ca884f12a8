-- needs: raw_trips
SELECT CAST(trip_id AS BIGINT) AS trip_id, tpep_pickup_datetime, PULocationID, total_amount FROM raw_trips
