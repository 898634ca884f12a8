-- needs: bronze_all, silver_zones, zone_history
SELECT t.trip_id, t.pickup_date, t.pickup_location_id,
  p.borough AS pickup_borough, p.zone AS pickup_zone, p.service_zone AS pickup_service_zone, t.dropoff_location_id,
  d.borough AS dropoff_borough, d.zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM (SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date FROM bronze_all
      WHERE dropoff_datetime > pickup_datetime AND trip_distance > 0
        AND pickup_location_id IN (SELECT location_id FROM silver_zones)
        AND dropoff_location_id IN (SELECT location_id FROM silver_zones)) t
ASOF LEFT JOIN (SELECT * FROM zone_history QUALIFY row_number() OVER (PARTITION BY location_id, valid_from ORDER BY change_id DESC) = 1) p
  ON t.pickup_location_id = p.location_id AND t.pickup_date >= p.valid_from
ASOF LEFT JOIN (SELECT * FROM zone_history QUALIFY row_number() OVER (PARTITION BY location_id, valid_from ORDER BY change_id DESC) = 1) d
  ON t.dropoff_location_id = d.location_id AND t.pickup_date >= d.valid_from
