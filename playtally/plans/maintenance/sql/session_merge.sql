SELECT application_cd, account_id, session_uuid, min(session_dt) AS session_dt,
       min(session_start_dttm) AS session_start_dttm, max(usable_end) AS session_end_dttm,
       count(usable_end) = 0 AS is_open
FROM (
    SELECT *, if(session_end_dttm >= session_start_dttm, session_end_dttm, NULL) AS usable_end
    FROM sessions
)
GROUP BY ALL
