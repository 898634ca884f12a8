-- needs:
SELECT row_number() OVER () AS trip_id, * FROM taxi_trips
