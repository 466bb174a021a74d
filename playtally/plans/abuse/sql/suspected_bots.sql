-- needs: unique_rounds
SELECT application_cd, account_id, round_start_dt, count(*) AS total_rounds,
       count(*) FILTER (won AND round_seconds_qty BETWEEN 0 AND 9999) AS fast_wins,
       max(pace) AS peak_rounds,
       count(*) FILTER (round_start_dttm < busy_until) AS overlapping_rounds,
       EXISTS (FROM blacklist b WHERE b.account_id = r.account_id) AS blacklisted
FROM (
    SELECT *,
           count(*) OVER (player_day ORDER BY epoch_us(round_start_dttm)
                          RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING) AS pace,
           max(round_end_dttm) OVER (player_day ORDER BY round_start_dttm, round_uuid
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM unique_rounds
    WHERE account_id IS NOT NULL
    WINDOW player_day AS (PARTITION BY application_cd, account_id, round_start_dt)
) r
GROUP BY application_cd, account_id, round_start_dt
HAVING fast_wins >= 10 OR peak_rounds >= 20 OR overlapping_rounds >= 3
