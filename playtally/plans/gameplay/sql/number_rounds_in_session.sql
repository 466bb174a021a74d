SELECT DISTINCT round_uuid, session_uuid,
       (rank() OVER (PARTITION BY round_start_dt, application_cd, account_id, session_uuid
                     ORDER BY round_start_dttm, round_uuid))::INT AS daily_round_number,
       count(*) OVER (PARTITION BY round_uuid) AS deliveries
FROM rounds
