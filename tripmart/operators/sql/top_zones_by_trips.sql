-- needs: zone_perf
SELECT zone AS zona_pickup, total_pickup_trips FROM zone_perf
ORDER BY total_pickup_trips DESC, location_id ASC LIMIT 5
