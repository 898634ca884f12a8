-- needs: issues
SELECT trip_id, error_type FROM issues
