-- needs: unique_rounds
WITH RECURSIVE stepped AS (
    SELECT application_cd, room_location, room_name,
           coalesce(lead(round_start_dt) OVER played, last_observed_dt + 1) - round_start_dt > 7
               AS churns,
           lead(room_location) OVER played AS next_location,
           lead(room_name) OVER played AS next_name
    FROM unique_rounds
    WHERE account_id IS NOT NULL AND room_name IS NOT NULL
    WINDOW played AS (PARTITION BY application_cd, account_id
                      ORDER BY round_start_dt, round_start_dttm, round_uuid)
), chances AS (
    SELECT DISTINCT application_cd, room_location, room_name, 0 AS horizon, 0::DOUBLE AS chance
    FROM stepped
    UNION ALL
    SELECT s.application_cd, s.room_location, s.room_name, horizon + 1,
           coalesce(avg(if(churns, 1, chance)) FILTER (churns OR next_name IS NOT NULL), 0)
    FROM stepped s
    JOIN chances c ON c.application_cd = s.application_cd
     AND c.room_location = coalesce(next_location, s.room_location)
     AND c.room_name = coalesce(next_name, s.room_name)
    WHERE horizon < 10
    GROUP BY ALL
)
SELECT application_cd, room_location, room_name,
       count(*) FILTER (churns OR next_name IS NOT NULL) AS steps,
       count(*) FILTER (churns) AS churn_steps, max(chance) AS churn_within_10
FROM stepped
JOIN chances USING (application_cd, room_location, room_name)
WHERE horizon = 10
GROUP BY ALL
