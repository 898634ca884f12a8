-- needs: silver
SELECT trip_id, 'speed invalid' AS error_type, pickup_location_id, pickup_hour, speed_mph, typical_speed_mph
FROM (SELECT *, max(CASE WHEN place = (n + 1) // 2 THEN speed_mph END) OVER (PARTITION BY pickup_location_id, pickup_hour) AS typical_speed_mph
      FROM (SELECT *, row_number() OVER (PARTITION BY pickup_location_id, pickup_hour ORDER BY speed_mph) AS place,
              count(*) OVER (PARTITION BY pickup_location_id, pickup_hour) AS n
            FROM (SELECT trip_id, pickup_location_id, pickup_hour,
                    CAST(trip_distance * 3600000000 AS DOUBLE) / (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) AS speed_mph
                  FROM silver)))
WHERE speed_mph > 4 * typical_speed_mph OR speed_mph < typical_speed_mph / 4
