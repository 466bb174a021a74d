-- needs: closing_rounds
SELECT application_cd, account_id, round_start_dt, day_rounds AS total_rounds,
       round_uuid AS last_round_uuid, room_stc.name AS room_name, round_result_cd, next_dt,
       days_between::INT AS days_between, churns::INT AS churned_d07, observable
FROM closing_rounds
