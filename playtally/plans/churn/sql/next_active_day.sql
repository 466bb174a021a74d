WITH played AS (SELECT DISTINCT application_cd, account_id, round_start_dt FROM rounds)
SELECT day.*, min(later.round_start_dt) AS next_dt,
       (coalesce(next_dt, (SELECT max(round_start_dt) + 1 FROM rounds)) - day.round_start_dt)::INT
           AS days_between,
       coalesce(next_dt, (SELECT max(round_start_dt) + 1 FROM rounds)) > day.round_start_dt + 7
           AS churns
FROM played day
LEFT JOIN played later ON later.application_cd = day.application_cd
 AND later.account_id IS NOT DISTINCT FROM day.account_id
 AND later.round_start_dt > day.round_start_dt
GROUP BY day.application_cd, day.account_id, day.round_start_dt
