-- needs: daily
SELECT pickup_date, total_revenue AS revenue_hari_ini,
  lag(total_revenue) OVER (ORDER BY pickup_date) AS revenue_kemarin,
  CAST(total_revenue - lag(total_revenue) OVER (ORDER BY pickup_date) AS DECIMAL(25,2)) AS selisih_perbandingan_revenue
FROM daily ORDER BY pickup_date
