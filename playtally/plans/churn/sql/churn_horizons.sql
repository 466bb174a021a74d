-- needs: closing_rounds
SELECT application_cd, round_start_dt, horizon_days, count(*) AS dau,
       count(*) FILTER (next_dt IS NULL OR next_dt > round_start_dt + horizon_days) AS churned,
       churned / dau AS churn_rate
FROM (SELECT *, unnest([1, 3, 7, 14, 28]) AS horizon_days FROM closing_rounds)
WHERE round_start_dt + horizon_days <= last_observed_dt
GROUP BY application_cd, round_start_dt, horizon_days
