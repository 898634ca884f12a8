-- needs: cleaned
SELECT h AS hour_start, trips_under_way, CAST(peak_trips AS BIGINT) AS peak_trips, average_trips
FROM (
  SELECT h, count(*) AS trips_under_way,
    CAST(sum(epoch_us(least(dropoff_datetime, h + INTERVAL 1 HOUR)) - epoch_us(greatest(pickup_datetime, h))) AS DOUBLE) / 3600000000 AS average_trips
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
        FROM cleaned)
  GROUP BY h
) JOIN (
  SELECT date_trunc('hour', moment) AS h, max(under_way) AS peak_trips
  FROM (SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS under_way
        FROM (SELECT pickup_datetime AS moment, 1 AS change FROM cleaned
              UNION ALL SELECT dropoff_datetime, -1 FROM cleaned
              UNION ALL SELECT unnest(generate_series(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)), 0 FROM cleaned)
        GROUP BY moment)
  GROUP BY 1
) USING (h)
