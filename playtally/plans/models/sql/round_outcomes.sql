-- needs: unique_rounds
SELECT application_cd, account_id, room_location, room_name, round_start_dt, won FROM unique_rounds
