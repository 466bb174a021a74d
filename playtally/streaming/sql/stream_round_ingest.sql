SELECT DISTINCT round_uuid, application_cd, account_id, round_start_dt, round_start_dttm,
       round_result_cd, received_dttm::DATE > round_start_dt AS is_late
FROM rounds
