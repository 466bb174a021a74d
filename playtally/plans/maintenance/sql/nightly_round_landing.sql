SELECT round_start_dt,
       if(received_dttm < TIMESTAMP '2022-08-06', DATE '2022-08-05', DATE '2022-08-07') AS landed_dt,
       count(DISTINCT round_uuid) AS total_rounds,
       count(DISTINCT account_id) AS accounts
FROM rounds
WHERE received_dttm < TIMESTAMP '2022-08-08'
GROUP BY ALL
