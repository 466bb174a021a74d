-- needs: unique_rounds
WITH paused AS (
    SELECT *, round_start_dttm - INTERVAL 30 MINUTE > lag(round_start_dttm) OVER (
        PARTITION BY application_cd, account_id ORDER BY round_start_dttm
    ) AS after_pause
    FROM unique_rounds
    WHERE account_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY application_cd, account_id ORDER BY round_start_dttm
    ) AS sitting
    FROM paused
)
SELECT application_cd, account_id, min(round_start_dttm) AS first_start_dttm,
       max(round_start_dttm) AS last_start_dttm, count(*) AS total_rounds,
       count(*) FILTER (won) AS wins
FROM numbered
GROUP BY application_cd, account_id, sitting
