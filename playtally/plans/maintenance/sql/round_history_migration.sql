SELECT round_start_dt,
       count(*) AS total_rounds,
       max(attempt_num)::BIGINT AS max_attempt,
       max(round_seconds_qty) AS max_duration_ms
FROM (SELECT DISTINCT ON (round_uuid) * FROM rounds WHERE received_dttm < TIMESTAMP '2022-08-08')
GROUP BY ALL
