-- needs: closing_rounds
SELECT application_cd, account_id, round_start_dt AS last_active_dt, round_start_dt + 8 AS alert_dt,
       round_uuid AS last_round_uuid, next_dt AS returned_dt
FROM closing_rounds
WHERE churns
