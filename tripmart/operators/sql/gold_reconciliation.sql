-- needs: silver, daily, zone_perf
SELECT 'vw_trip_enriched' AS relation_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS total_trips,
  CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_revenue FROM silver
UNION ALL
SELECT 'vw_daily_trip_summary', count(*), COALESCE(sum(total_trips), 0), CAST(sum(total_revenue) AS DECIMAL(24,2)) FROM daily
UNION ALL
SELECT 'vw_zone_performance', count(*), COALESCE(sum(total_pickup_trips), 0), CAST(sum(total_revenue) AS DECIMAL(24,2)) FROM zone_perf
