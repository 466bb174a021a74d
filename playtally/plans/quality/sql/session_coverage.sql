-- needs: unique_rounds
SELECT application_cd, round_start_dt, status, count(*) AS total_rounds,
       count(*) / sum(count(*)) OVER (PARTITION BY application_cd, round_start_dt) AS round_share
FROM (
    SELECT r.application_cd, round_start_dt,
           ['no_key', 'matched', 'other_date', 'other_family', 'no_session'][min(CASE
               WHEN r.account_id IS NULL OR r.session_uuid IS NULL OR application_family IS NULL
                   THEN 1
               WHEN upper(s.application_family_name) = application_family
                   THEN if(session_dt = round_start_dt, 2, 3)
               WHEN session_dt IS NOT NULL THEN 4
               ELSE 5 END)] AS status
    FROM unique_rounds r
    LEFT JOIN sessions s ON s.account_id = r.account_id AND s.session_uuid = r.session_uuid
    GROUP BY r.application_cd, round_start_dt, round_uuid
)
GROUP BY application_cd, round_start_dt, status
