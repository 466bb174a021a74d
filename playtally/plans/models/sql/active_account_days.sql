SELECT account_id, activity_dt FROM game_activity WHERE account_id IS NOT NULL
UNION
SELECT account_id, activity_dt FROM account_activity WHERE account_id IS NOT NULL
