-- needs:
WITH zk AS (SELECT LocationID AS k, count(*) AS n FROM taxi_zones GROUP BY 1),
rk AS (SELECT run_id AS k, count(*) AS n FROM pipeline_runs GROUP BY 1)
SELECT 'zone_id_null' AS rule, CAST(coalesce((SELECT sum(n) FROM zk WHERE k IS NULL), 0) AS BIGINT) AS violations
UNION ALL SELECT 'zone_id_repeated', CAST((SELECT count(*) FROM zk WHERE k IS NOT NULL AND n > 1) AS BIGINT)
UNION ALL SELECT 'run_id_null', CAST(coalesce((SELECT sum(n) FROM rk WHERE k IS NULL), 0) AS BIGINT)
UNION ALL SELECT 'run_id_repeated', CAST((SELECT count(*) FROM rk WHERE k IS NOT NULL AND n > 1) AS BIGINT)
UNION ALL SELECT 'run_required_null', CAST((SELECT count(*) FROM pipeline_runs
  WHERE step_name IS NULL OR status IS NULL OR run_time IS NULL) AS BIGINT)
UNION ALL SELECT 'run_status_invalid', CAST((SELECT count(*) FROM pipeline_runs
  WHERE status IS NOT NULL AND status NOT IN ('success', 'failed')) AS BIGINT)
