-- needs: delivered_transactions
SELECT DISTINCT round_uuid, operation_moment, upper(action) AS action, application_cd, account_id,
       date_diff('microsecond', round_start_dttm, operation_moment) / 1e6 AS seconds_into_round
FROM rounds
JOIN delivered_transactions USING (application_cd, account_id)
WHERE upper(action) IN ('BUYWITHGAMECURRENCY', 'USE')
  AND round_start_dttm < operation_moment AND operation_moment < round_end_dttm
  AND round_end_dttm <= round_start_dttm + INTERVAL 6 HOUR
