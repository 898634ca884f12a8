-- needs: silver
SELECT dropoff_location_id AS location_id, CAST(count(*) AS BIGINT) AS total_dropoff_trips
FROM silver
GROUP BY 1
