-- needs: daily
SELECT d.pickup_date, d.total_trips, CAST(s.total AS DOUBLE) / s.days AS average_trip
FROM daily d, (SELECT sum(total_trips) AS total, count(*) AS days FROM daily) s
WHERE 2 * d.total_trips * s.days < s.total OR 2 * d.total_trips * s.days > 3 * s.total
