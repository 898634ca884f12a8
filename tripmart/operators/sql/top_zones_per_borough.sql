-- needs: zone_perf
SELECT * FROM (
  SELECT zone, borough, total_pickup_trips,
    CAST(rank() OVER (PARTITION BY borough ORDER BY total_pickup_trips DESC) AS INTEGER) AS rank_zone_per_trips
  FROM zone_perf) AS t
WHERE rank_zone_per_trips <= 3
