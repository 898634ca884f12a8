-- needs: zones, zones_next
SELECT coalesce(o.location_id, n.location_id) AS location_id,
  CASE WHEN o.location_id IS NULL THEN 'added' WHEN n.location_id IS NULL THEN 'retired' ELSE 'changed' END AS change,
  o.borough AS old_borough, o.zone AS old_zone, o.service_zone AS old_service_zone,
  n.borough AS new_borough, n.zone AS new_zone, n.service_zone AS new_service_zone
FROM zones o FULL OUTER JOIN zones_next n ON o.location_id = n.location_id
WHERE o.location_id IS NULL OR n.location_id IS NULL
  OR o.borough IS DISTINCT FROM n.borough OR o.zone IS DISTINCT FROM n.zone
  OR o.service_zone IS DISTINCT FROM n.service_zone
