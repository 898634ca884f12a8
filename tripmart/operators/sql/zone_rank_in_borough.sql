-- needs: zone_perf
SELECT zone, borough, total_pickup_trips,
  CAST(rank() OVER (PARTITION BY borough ORDER BY total_pickup_trips DESC) AS INTEGER) AS borough_rank
FROM zone_perf
