-- needs: bronze_trips
SELECT CAST(row_number() OVER (ORDER BY rule_order, trip_id) AS BIGINT) AS issue_id, trip_id, error_type
FROM (
  SELECT trip_id, 1 AS rule_order, 'duration invalid' AS error_type FROM bronze_trips
  WHERE pickup_datetime >= dropoff_datetime
  UNION ALL
  SELECT trip_id, 2 AS rule_order, 'distance invalid' AS error_type FROM bronze_trips
  WHERE trip_distance <= 0
) AS t
