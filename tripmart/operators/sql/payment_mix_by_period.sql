-- needs: silver
SELECT time_period, payment_type_label, total_trips,
  CAST(total_trips AS DOUBLE) / sum(total_trips) OVER (PARTITION BY time_period) AS share
FROM (SELECT time_period, payment_type_label, CAST(count(*) AS BIGINT) AS total_trips FROM silver GROUP BY 1, 2) AS t
