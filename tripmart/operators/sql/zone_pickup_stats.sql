-- needs: zone_pickups
SELECT * FROM zone_pickups
