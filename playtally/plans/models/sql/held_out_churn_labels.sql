-- needs: closing_rounds
SELECT application_cd, account_id, round_start_dt, churns::INT AS churned
FROM closing_rounds
WHERE round_start_dt BETWEEN DATE '2022-07-28' AND DATE '2022-08-03'
