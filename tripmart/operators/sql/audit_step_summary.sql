-- needs:
SELECT step_name, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS successes,
  CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failures,
  max(run_id) AS last_run_id,
  arg_max(status, run_id) AS last_status,
  max(run_time) FILTER (WHERE status = 'success') AS last_success_time,
  CAST(count(*) FILTER (WHERE status = 'failed' AND error_message IS NOT NULL AND error_message <> '') AS BIGINT)
    AS failures_with_message
FROM pipeline_runs GROUP BY 1
