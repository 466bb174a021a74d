-- needs: unique_rounds
SELECT application_cd, short_app_version_val, window_start, count(*) AS total_rounds,
       count(*) FILTER (round_end_dttm IS NULL) AS unfinished_rounds,
       total_rounds >= 10 AND unfinished_rounds * 5 > total_rounds AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, round_start_dttm)
           - to_minutes(unnest([0, 15, 30, 45]))
           AS window_start
    FROM unique_rounds
    WHERE received_dttm <= round_start_dttm + INTERVAL 2 HOUR
)
GROUP BY application_cd, short_app_version_val, window_start
