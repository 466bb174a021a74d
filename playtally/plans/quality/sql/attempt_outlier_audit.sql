-- needs: unique_rounds
SELECT round_uuid, account_id, application_cd, room_location, room_name, attempt_num,
       row_number() OVER tries AS observed_attempt,
       lag(attempt_num) OVER tries AS previous_attempt_num, won AS is_win
FROM unique_rounds
WHERE account_id IS NOT NULL AND room_name IS NOT NULL
WINDOW tries AS (PARTITION BY account_id, application_cd, room_location, room_name
                 ORDER BY round_start_dttm, round_uuid)
QUALIFY attempt_num >= 200
