-- needs: zones
SELECT * FROM zones
