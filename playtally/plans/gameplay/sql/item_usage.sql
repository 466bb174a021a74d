-- needs: usage_of_all_dates
SELECT * FROM usage_of_all_dates WHERE activity_dt = DATE '2022-08-07'
