-- needs: raw_trips
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS late_rows,
  max(CAST(epoch_us(h) - epoch_us(tpep_pickup_datetime) AS DOUBLE) / 60000000) AS max_lateness_minutes
FROM (SELECT tpep_pickup_datetime,
        max(tpep_pickup_datetime) OVER (ORDER BY trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
      FROM raw_trips) AS t
WHERE h IS NOT NULL AND epoch_us(h) - epoch_us(tpep_pickup_datetime) > 3600000000
GROUP BY 1
