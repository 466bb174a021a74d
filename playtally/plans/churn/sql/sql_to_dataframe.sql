-- needs: d7_churn_report
SELECT round_result_cd, moves_remaining_group, sum(dau)::BIGINT AS dau,
       sum(d7_churned) / nullif(sum(dau), 0) AS churn_rate
FROM d7_churn_report
WHERE round_start_dt <= DATE '2022-07-31'
GROUP BY ALL
