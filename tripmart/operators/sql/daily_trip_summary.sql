-- needs: daily
SELECT * FROM daily
