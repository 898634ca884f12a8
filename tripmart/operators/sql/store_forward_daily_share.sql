-- needs: silver
SELECT pickup_date, CAST(count(*) AS BIGINT) AS total_trips,
  CAST(count(*) FILTER (WHERE store_and_fwd_label = 'Store and Forward') AS BIGINT) AS store_forward_trips,
  CAST(count(*) FILTER (WHERE store_and_fwd_label = 'Unknown') AS BIGINT) AS unknown_flag_trips,
  CAST(count(*) FILTER (WHERE store_and_fwd_label = 'Store and Forward') AS DOUBLE) / count(*) AS store_forward_share
FROM silver GROUP BY 1
