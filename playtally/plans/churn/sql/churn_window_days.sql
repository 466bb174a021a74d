-- needs: ordered_rounds
SELECT *,
       lead(round_start_dt) OVER (PARTITION BY application_cd, account_id ORDER BY round_start_dt)
           AS next_dt,
       coalesce(next_dt, DATE '2022-08-08') - round_start_dt AS days_between
FROM (
    SELECT *
    FROM ordered_rounds
    WHERE DATE '2022-08-07' - round_start_dt BETWEEN 0 AND 21
      AND application_family IN ('GAME 1', 'GAME 2', 'GAME 3', 'GAME 4')
    QUALIFY row_number() OVER (PARTITION BY application_cd, account_id, round_start_dt
                               ORDER BY round_start_dttm DESC, round_uuid DESC) = 1
)
