-- needs: churn_window_days
SELECT DATE '2022-08-07' AS date_to_process, round_start_dt, count(account_id) AS dau,
       count(*) FILTER (days_between > 7) AS d7_churned, d7_churned / nullif(dau, 0) AS churn_rate
FROM churn_window_days
GROUP BY round_start_dt
