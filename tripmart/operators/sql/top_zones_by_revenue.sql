-- needs: silver
SELECT pickup_zone, CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_revenue
FROM silver GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS LAST LIMIT 5
