-- needs: daily_level_loads
SELECT * EXCLUDE (complete), false AS reloaded FROM daily_level_loads WHERE complete
