-- needs: unique_rounds
SELECT round_uuid, application_cd, round_start_dt,
       concat_ws(',',
           if(account_id IS NULL, 'no_account', NULL),
           if(session_uuid IS NULL, 'no_session', NULL),
           if(trim(coalesce(room_name, ''), ' ') = '', 'no_level', NULL),
           if(application_cd NOT IN (SELECT application_cd FROM games), 'unknown_app', NULL),
           if(round_end_dttm < round_start_dttm, 'ends_before_start', NULL),
           if(attempt_num >= 200, 'attempt_outlier', NULL),
           if(round_moves_stc.remaining < 0 OR round_moves_stc.used < 0, 'negative_moves', NULL)
       ) AS reasons, deliveries
FROM unique_rounds
WHERE reasons <> ''
