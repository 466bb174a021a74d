-- needs: players_of_all_dates
SELECT * FROM players_of_all_dates WHERE round_start_dt = DATE '2022-08-07'
