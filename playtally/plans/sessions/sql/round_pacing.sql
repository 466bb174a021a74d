-- needs: unique_rounds
SELECT application_cd, round_result_cd, count(*) AS total_rounds,
       count(*) FILTER (next_start IS NULL) AS session_ends, count(*) FILTER (again) AS retries,
       total_rounds - session_ends - retries AS moves_on,
       (list(pause ORDER BY pause) FILTER (pause >= 0))[(count(*) FILTER (pause >= 0) + 1) // 2]
           AS median_pause_seconds
FROM (
    SELECT *, lead(round_start_dttm) OVER played AS next_start,
           lead(room_name) OVER played = room_name
               AND lead(room_location) OVER played = room_location AS again,
           date_diff('microsecond', round_end_dttm, next_start) / 1e6 AS pause
    FROM unique_rounds
    WHERE account_id IS NOT NULL AND session_uuid IS NOT NULL
    WINDOW played AS (PARTITION BY application_cd, account_id, session_uuid
                      ORDER BY round_start_dttm, round_uuid)
)
GROUP BY application_cd, round_result_cd
