-- needs: unique_rounds
SELECT round_uuid, lag(round_start_dttm) OVER played AS previous_round_start_dttm,
       lag(round_end_dttm) OVER played AS previous_round_end_dttm
FROM unique_rounds
WINDOW played AS (PARTITION BY round_start_dt, application_cd, account_id
                  ORDER BY round_start_dttm, round_uuid)
