-- needs: unique_rounds
SELECT application_cd, account_id, session_uuid, opened AS session_start_dttm,
       if(closed >= opened, date_diff('microsecond', opened, closed) / 1e6, NULL)
           AS session_seconds,
       count(round_uuid) AS total_rounds, count(*) FILTER (won) AS wins,
       min(date_diff('microsecond', opened, round_start_dttm) / 1e6) AS seconds_to_first_round,
       last(round_result_cd ORDER BY round_start_dttm, round_uuid) AS last_result_cd
FROM (
    SELECT application_cd, account_id, session_uuid, min(session_start_dttm) AS opened,
           max(session_end_dttm) AS closed
    FROM sessions
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN unique_rounds USING (application_cd, account_id, session_uuid)
GROUP BY application_cd, account_id, session_uuid, opened, closed
