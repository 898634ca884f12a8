-- needs:
SELECT CAST(m.top + s.pos AS BIGINT) AS run_id, s.step_name, 'success' AS status, CAST(NULL AS VARCHAR) AS error_message
FROM (SELECT max(run_id) AS top FROM pipeline_runs) AS m,
     (VALUES (1, 'bronze_load'), (2, 'silver_transform'), (3, 'gold_mart')) AS s(pos, step_name)
