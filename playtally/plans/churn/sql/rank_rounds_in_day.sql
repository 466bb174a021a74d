-- needs: unique_rounds
SELECT round_uuid, application_cd, account_id, round_start_dt, round_start_dttm,
       count(*) OVER (PARTITION BY application_cd, account_id, round_start_dt
                      ORDER BY round_start_dttm DESC, round_uuid DESC) AS rank_from_last
FROM unique_rounds
