-- needs: silver
SELECT trip_id, pickup_date, pickup_hour, pickup_day_name, is_weekend, time_period FROM silver
