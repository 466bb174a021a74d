-- needs: segmented_balances
SELECT * EXCLUDE (balance_dt) FROM segmented_balances WHERE balance_dt = activity_dt
