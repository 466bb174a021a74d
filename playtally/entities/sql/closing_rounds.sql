-- needs: unique_rounds
-- The last round of each player's day, with the silence that follows.
SELECT *,
       lead(round_start_dt) OVER (PARTITION BY application_cd, account_id ORDER BY round_start_dt)
           AS next_dt,
       coalesce(next_dt, last_observed_dt + 1) - round_start_dt AS days_between,
       days_between > 7 AS churns,
       round_start_dt <= last_observed_dt - 7 AS observable
FROM (
    SELECT *, count(*) OVER (PARTITION BY application_cd, account_id, round_start_dt) AS day_rounds
    FROM unique_rounds
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application_cd, account_id, round_start_dt
                               ORDER BY round_start_dttm DESC, round_uuid DESC) = 1
)
