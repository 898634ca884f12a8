-- needs: bronze_legacy, bronze_trips
SELECT * FROM bronze_legacy
UNION ALL
SELECT * REPLACE (trip_id + (SELECT count(*) FROM bronze_legacy) AS trip_id) FROM bronze_trips
