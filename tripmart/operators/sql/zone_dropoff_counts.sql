-- needs: zone_dropoffs
SELECT * FROM zone_dropoffs
