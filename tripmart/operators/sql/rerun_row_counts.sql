-- needs: cleaned, issues, silver_zones
SELECT 'bronze_trips' AS table_name, CAST((SELECT count(*) FROM taxi_trips) AS BIGINT) AS row_count
UNION ALL SELECT 'bronze_zones', CAST((SELECT count(*) FROM taxi_zones) AS BIGINT)
UNION ALL SELECT 'silver_zones', CAST((SELECT count(*) FROM silver_zones) AS BIGINT)
UNION ALL SELECT 'silver_trips', CAST((SELECT count(*) FROM cleaned) AS BIGINT)
UNION ALL SELECT 'data_quality_issues', CAST((SELECT count(*) FROM issues) AS BIGINT)
UNION ALL SELECT 'audit', CAST(6 AS BIGINT)
