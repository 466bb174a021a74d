-- needs: gameplay_report_backfill
SELECT * FROM gameplay_report_backfill WHERE round_start_dt = DATE '2022-08-07'
