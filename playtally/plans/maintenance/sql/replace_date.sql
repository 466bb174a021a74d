-- needs: daily_level_loads
SELECT * EXCLUDE (complete), complete AS reloaded
FROM daily_level_loads
WHERE complete = (round_start_dt = DATE '2022-08-07')
