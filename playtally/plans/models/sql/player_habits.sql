-- needs: unique_rounds
SELECT application_cd, account_id, count(DISTINCT round_start_dt) AS active_days,
       count(*) / active_days AS rounds_per_day, avg(won::INT) AS win_rate,
       avg(coalesce(payer_ind = 1, false)::INT) AS payer_share
FROM unique_rounds
WHERE account_id IS NOT NULL
GROUP BY application_cd, account_id
