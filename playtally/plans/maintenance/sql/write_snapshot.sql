-- needs: daily_level_loads
SELECT * EXCLUDE (complete) FROM daily_level_loads WHERE complete
