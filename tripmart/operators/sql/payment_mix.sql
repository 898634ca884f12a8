-- needs: silver
SELECT payment_type_label, CAST(count(payment_type_label) AS BIGINT) AS total_user_payment
FROM silver GROUP BY 1 ORDER BY 2 DESC
