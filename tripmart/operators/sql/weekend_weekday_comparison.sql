-- needs: silver
SELECT p.is_weekend, p.time_period, p.total_trips, d.days, CAST(p.total_trips AS DOUBLE) / d.days AS trips_per_day
FROM (SELECT is_weekend, time_period, CAST(count(*) AS BIGINT) AS total_trips FROM silver GROUP BY 1, 2) p
JOIN (SELECT is_weekend, CAST(count(DISTINCT pickup_date) AS BIGINT) AS days FROM silver GROUP BY 1) d
  ON p.is_weekend = d.is_weekend
