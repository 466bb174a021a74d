-- needs: closing_rounds
WITH visits AS (
    SELECT application_cd, room_location, room_name,
           count(DISTINCT (account_id, round_start_dt)) AS player_days
    FROM unique_rounds
    WHERE account_id IS NOT NULL AND round_start_dt <= last_observed_dt - 7
    GROUP BY ALL
), exits AS (
    SELECT application_cd, room_location, room_name, count(*) AS churned,
           count(*) FILTER (won) AS churned_after_win
    FROM closing_rounds
    WHERE churns AND observable
    GROUP BY ALL
)
SELECT application_cd, room_location, room_name,
       (row_number() OVER (PARTITION BY application_cd
                           ORDER BY churned DESC, room_location, room_name))::INT AS level_rank,
       player_days, churned, churned_after_win, churned / player_days AS churn_rate
FROM visits
JOIN exits USING (application_cd, room_location, room_name)
QUALIFY level_rank <= 20
