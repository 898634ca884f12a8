-- needs: zone_perf
SELECT * FROM zone_perf
