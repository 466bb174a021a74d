SELECT DISTINCT account_id,
       EXISTS (FROM blacklist b WHERE b.account_id = a.account_id)::INT AS blacklisted,
       account_id % 5 = 0 AS held_out
FROM account_activity a
WHERE account_id IS NOT NULL
