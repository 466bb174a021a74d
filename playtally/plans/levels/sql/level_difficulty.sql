-- needs: unique_rounds
SELECT application_cd, room_location, room_name, count(*) AS total_rounds,
       count(DISTINCT account_id) AS players, count(*) FILTER (won) AS wins,
       avg(won::INT) AS win_rate, avg(attempts) AS mean_attempts_to_win,
       list(attempts ORDER BY attempts NULLS LAST)[(count(attempts) + 1) // 2]
           AS median_attempts_to_win,
       count(*) FILTER (won AND round_moves_stc.remaining IN (0, 1, 2)) AS close_wins
FROM (SELECT *, if(won AND attempt_num < 200, attempt_num, NULL) AS attempts FROM unique_rounds)
WHERE room_name IS NOT NULL
GROUP BY ALL
