-- needs: unique_rounds
SELECT application_cd, account_id, round_start_dt, round_uuid, round_result_cd,
       round_moves_stc.remaining AS moves_remaining
FROM unique_rounds
WHERE application_family IN ('GAME 1', 'GAME 2', 'GAME 3', 'GAME 4')
QUALIFY row_number() OVER (PARTITION BY application_cd, account_id, round_start_dt
                           ORDER BY round_start_dttm DESC, round_uuid DESC) = 1
