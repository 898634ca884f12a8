-- needs: bronze_trips
SELECT * FROM bronze_trips
