-- needs: silver
SELECT * FROM (
  SELECT pickup_location_id, dropoff_location_id, total_trips,
    CAST(rank() OVER (PARTITION BY pickup_location_id ORDER BY total_trips DESC) AS INTEGER) AS route_rank
  FROM (SELECT pickup_location_id, dropoff_location_id, CAST(count(*) AS BIGINT) AS total_trips
        FROM silver GROUP BY 1, 2) AS r) AS t
WHERE route_rank <= 3
