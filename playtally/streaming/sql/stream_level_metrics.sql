-- needs: unique_rounds
SELECT application_cd, room_location, room_name, date_trunc('hour', round_start_dttm) AS hour_start,
       count(*) AS total_rounds, count(*) FILTER (won) AS wins,
       count(*) FILTER (round_end_dttm IS NULL) AS unfinished_rounds,
       sum(round_moves_stc.used)::BIGINT AS moves_used
FROM unique_rounds
WHERE room_name IS NOT NULL
GROUP BY ALL
