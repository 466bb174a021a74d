-- needs: moments_of_all_dates
SELECT * EXCLUDE (as_written)
FROM moments_of_all_dates
WHERE round_start_dt = DATE '2022-08-07' AND NOT as_written
