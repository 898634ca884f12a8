-- needs: bronze_all
SELECT * FROM bronze_all
