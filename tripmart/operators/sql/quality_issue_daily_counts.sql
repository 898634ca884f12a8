-- needs: bronze_trips
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(*) FILTER (WHERE pickup_datetime >= dropoff_datetime) AS BIGINT) AS duration_issues,
  CAST(count(*) FILTER (WHERE trip_distance <= 0) AS BIGINT) AS distance_issues,
  CAST(count(*) FILTER (WHERE pickup_datetime >= dropoff_datetime OR trip_distance <= 0) AS BIGINT) AS trips_with_issue
FROM bronze_trips GROUP BY 1
