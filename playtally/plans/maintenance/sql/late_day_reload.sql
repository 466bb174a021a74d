-- needs: unique_rounds
SELECT round_start_dt, application_cd, room_location, room_name, count(*) AS total_rounds,
       count(*) FILTER (won) AS wins, count(DISTINCT account_id) AS players,
       round_start_dt IN (
           SELECT round_start_dt FROM rounds WHERE received_dttm >= TIMESTAMP '2022-08-08'
       ) AS reloaded
FROM unique_rounds
WHERE room_name IS NOT NULL
GROUP BY round_start_dt, application_cd, room_location, room_name
