-- needs: cleaned
SELECT pickup_location_id, dropoff_location_id, CAST(sum(n) AS BIGINT) AS total_trips, CAST(sum(n // 2) AS BIGINT) AS shared_rides
FROM (
  SELECT pickup_location_id, dropoff_location_id, run, count(*) AS n
  FROM (SELECT *, sum(apart) OVER (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY place) AS run
        FROM (SELECT *, row_number() OVER route AS place,
                CASE WHEN pickup_datetime <= lag(pickup_datetime) OVER route + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS apart
              FROM (SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, trip_distance, pickup_location_id, dropoff_location_id FROM cleaned)
              WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_datetime, dropoff_datetime, trip_distance, vendor_id)))
  GROUP BY ALL)
GROUP BY ALL
