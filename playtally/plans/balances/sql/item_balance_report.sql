-- needs: segmented_balances
SELECT * EXCLUDE (balance_dt)
FROM segmented_balances
ANTI JOIN (FROM blacklist WHERE upper(application_family) = 'MAHJONG') USING (account_id)
WHERE upper(application_family) = 'GAME 1' AND activity_dt >= DATE '2022-05-10'
  AND balance_dt = activity_dt
