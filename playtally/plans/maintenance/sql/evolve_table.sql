-- needs: daily_level_loads
SELECT * EXCLUDE (complete)
         REPLACE (if(round_start_dt < DATE '2022-08-07', NULL, players) AS players)
FROM daily_level_loads
WHERE complete
