-- needs: zones
SELECT * FROM zones WHERE location_id IS NOT NULL
