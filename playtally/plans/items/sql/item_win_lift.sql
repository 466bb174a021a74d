-- needs: unique_rounds, delivered_uses
WITH aided AS (
    SELECT DISTINCT round_uuid, application_cd, room_location, room_name, won, resource_cd
    FROM unique_rounds
    JOIN delivered_uses USING (application_cd, account_id)
    WHERE operation_moment > round_start_dttm AND operation_moment < round_end_dttm
), base AS (
    SELECT application_cd, room_location, room_name, avg(won::INT) AS base_rate
    FROM unique_rounds
    ANTI JOIN aided USING (round_uuid)
    WHERE account_id IS NOT NULL AND round_end_dttm IS NOT NULL
    GROUP BY ALL
)
SELECT application_cd, resource_cd, count(*) AS aided_rounds, avg(won::INT) AS win_rate,
       avg(base_rate) AS expected_win_rate, win_rate / nullif(expected_win_rate, 0) AS lift
FROM aided
JOIN base USING (application_cd, room_location, room_name)
GROUP BY application_cd, resource_cd
