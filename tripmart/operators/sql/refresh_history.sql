-- needs:
SELECT first_run_id, attempts, finished_at, outcome, CASE WHEN outcome = 'failed' THEN last_step END AS failed_step,
  CASE WHEN outcome <> 'published' THEN (
    SELECT min(run_time) FROM pipeline_runs WHERE step_name = 'gold_mart' AND status = 'success' AND run_time > finished_at
  ) END AS recovered_at
FROM (SELECT min(run_id) AS first_run_id, CAST(count(*) AS BIGINT) AS attempts, arg_max(run_time, run_id) AS finished_at,
        arg_max(step_name, run_id) AS last_step,
        CASE WHEN arg_max(status, run_id) = 'failed' THEN 'failed'
          WHEN arg_max(step_name || '/' || status, run_id) = 'gold_mart/success' THEN 'published' ELSE 'unfinished' END AS outcome
      FROM (SELECT *, count(*) FILTER (step_name = 'bronze_load') OVER (ORDER BY run_id) AS refresh FROM pipeline_runs)
      GROUP BY refresh)
