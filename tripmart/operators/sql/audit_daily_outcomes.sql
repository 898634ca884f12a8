-- needs:
SELECT CAST(run_time AS DATE) AS run_date, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failures,
  coalesce(bool_or(step_name = 'gold_mart' AND status = 'success'), false) AS gold_published
FROM pipeline_runs GROUP BY 1
