-- needs: silver
SELECT s.trip_id, s.pickup_zone, s.trip_duration_minutes, CAST(z.total AS DOUBLE) / z.n AS average_duration
FROM silver s
JOIN (SELECT pickup_location_id, sum(trip_duration_minutes) AS total, count(trip_duration_minutes) AS n
      FROM silver GROUP BY 1) z ON s.pickup_location_id = z.pickup_location_id
WHERE s.trip_duration_minutes * z.n > z.total
ORDER BY s.trip_duration_minutes DESC
