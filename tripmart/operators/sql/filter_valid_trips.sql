-- needs: cleaned
SELECT trip_id, pickup_location_id, dropoff_location_id FROM cleaned
