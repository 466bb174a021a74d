-- needs: closing_rounds
WITH played AS (
    SELECT application_cd, account_id, round_start_dt, next_dt, round_start_dt - lag(round_start_dt)
           OVER (PARTITION BY application_cd, account_id ORDER BY round_start_dt) AS gap
    FROM closing_rounds
), seen_from AS (
    SELECT *, unnest((
        SELECT generate_series(min(round_start_dt), max(round_start_dt), INTERVAL 1 DAY)::DATE[]
        FROM rounds
    )) AS calendar_dt
    FROM played
)
SELECT application_cd, calendar_dt,
       count(*) FILTER (age = 0 AND gap IS NULL) AS new_players,
       count(*) FILTER (age = 0 AND gap <= 7) AS continuing_players,
       count(*) FILTER (age = 0 AND gap > 7) AS returned_players,
       count(*) FILTER (age = 7 AND (next_dt IS NULL OR next_dt > calendar_dt)) AS lost_players,
       count(DISTINCT account_id) FILTER (age BETWEEN 0 AND 6) AS live_players
FROM (SELECT *, calendar_dt - round_start_dt AS age FROM seen_from)
GROUP BY ALL
