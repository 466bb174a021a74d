SELECT session_dt,
       if(session_end_dttm >= TIMESTAMP '2022-08-01', 'august', 'july') AS delivery,
       count(*) AS delivered_rows,
       count(DISTINCT account_id) AS accounts
FROM sessions
GROUP BY ALL
