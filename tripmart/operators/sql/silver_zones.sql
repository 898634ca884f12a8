-- needs: silver_zones
SELECT * FROM silver_zones
