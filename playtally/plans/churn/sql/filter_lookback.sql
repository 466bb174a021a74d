SELECT round_uuid, application_cd, account_id, round_start_dt
FROM rounds
WHERE DATE '2022-08-07' - round_start_dt BETWEEN 0 AND 21
