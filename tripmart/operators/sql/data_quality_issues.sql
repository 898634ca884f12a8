-- needs: issues
SELECT * FROM issues
