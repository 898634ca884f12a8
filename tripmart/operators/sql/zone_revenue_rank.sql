-- needs: zone_perf
SELECT zone, total_revenue, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank
FROM zone_perf ORDER BY revenue_rank
