-- needs: silver
SELECT * FROM silver
