-- needs: bronze_trips, cleaned
SELECT CAST(b.pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(c.trip_id) AS BIGINT) AS cleaned_trips
FROM bronze_trips b LEFT JOIN cleaned c ON b.trip_id = c.trip_id
WHERE CAST(b.pickup_datetime AS DATE) < DATE '2026-01-01' OR CAST(b.pickup_datetime AS DATE) >= DATE '2026-04-01'
GROUP BY 1
