-- needs: unique_rounds
SELECT application_cd, room_location, room_name, account_id,
       min(round_start_dttm) AS first_start_dttm,
       min(round_start_dttm) FILTER (won) AS cleared_dttm,
       count(*) AS rounds_needed, count(DISTINCT round_start_dt) AS days_needed,
       sum(if(round_seconds_qty > 0, round_seconds_qty, 0))::BIGINT AS play_ms
FROM (
    FROM unique_rounds
    WHERE account_id IS NOT NULL AND room_name IS NOT NULL
    QUALIFY sum(won::INT) OVER (PARTITION BY application_cd, room_location, room_name, account_id
                                ORDER BY round_start_dttm, round_uuid) = won::INT
)
GROUP BY ALL
