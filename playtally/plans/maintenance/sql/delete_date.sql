-- needs: daily_level_loads
SELECT * EXCLUDE (complete), false AS reloaded
FROM daily_level_loads
WHERE NOT complete AND round_start_dt <> DATE '2022-08-07'
