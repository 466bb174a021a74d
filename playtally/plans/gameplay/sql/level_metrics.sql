-- needs: gameplay_level_report
SELECT * EXCLUDE (daily_level_players) FROM gameplay_level_report
