-- needs:
SELECT run_id, step_name, run_time,
  CASE WHEN strpos(error_message, chr(10)) > 0 THEN substr(error_message, 1, strpos(error_message, chr(10)) - 1)
       ELSE error_message END AS error_first_line,
  CAST(length(error_message) AS INTEGER) AS message_chars
FROM pipeline_runs WHERE status = 'failed'
