-- needs: closing_rounds
WITH played AS (
    SELECT *, min(round_start_dt) OVER (PARTITION BY application_cd, account_id) AS first_dt,
           count(*) FILTER (churns) OVER (PARTITION BY application_cd) AS churned
    FROM closing_rounds
), moved AS (
    SELECT DISTINCT gone.application_cd AS from_application_cd, gone.account_id,
           gone.round_start_dt, gone.churned, seen.application_cd AS to_application_cd,
           seen.first_dt > gone.round_start_dt AS first_time
    FROM played gone
    JOIN played seen ON seen.account_id = gone.account_id
     AND seen.application_cd <> gone.application_cd
     AND seen.round_start_dt - gone.round_start_dt BETWEEN 1 AND 7
    WHERE gone.churns
)
SELECT from_application_cd, to_application_cd, count(*) AS moves,
       count(*) FILTER (first_time) AS first_time_moves, churned, moves / churned AS move_share
FROM moved
GROUP BY from_application_cd, to_application_cd, churned
