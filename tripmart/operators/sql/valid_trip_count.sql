-- needs: silver
SELECT CAST(count(pickup_datetime) AS BIGINT) AS total_valid_trips FROM silver
WHERE dropoff_datetime > pickup_datetime AND trip_distance > 0
