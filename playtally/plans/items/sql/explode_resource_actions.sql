-- needs: delivered_transactions
SELECT application_cd, account_id, activity_dt, action, operation_moment, len(legs)::INT AS legs
FROM delivered_transactions
