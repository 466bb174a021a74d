-- needs: closing_rounds
WITH runs AS (
    SELECT *, sum(won::INT) OVER (PARTITION BY application_cd, account_id
                                  ORDER BY round_start_dt, round_start_dttm, round_uuid) AS run
    FROM unique_rounds
), streaks AS (
    SELECT round_uuid, count(*) FILTER (NOT won) OVER (
        PARTITION BY application_cd, account_id, run
        ORDER BY round_start_dt, round_start_dttm, round_uuid
    ) AS losing_streak
    FROM runs
)
SELECT application_cd, losing_streak, count(*) AS player_days, count(*) FILTER (churns) AS churned,
       churned / player_days AS churn_rate
FROM closing_rounds
JOIN streaks USING (round_uuid)
WHERE observable
GROUP BY application_cd, losing_streak
