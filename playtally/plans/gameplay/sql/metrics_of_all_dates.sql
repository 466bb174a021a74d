-- needs: moments_of_all_dates, moves_labels
SELECT as_written, application_cd, application_family_name, market_cd, round_start_dt, payer_ind,
       room_location, room_name, room_order, main_content_ind, round_result_cd,
       moves_label AS moves_remaining_group,
       count(*) FILTER (moment = 2) AS pre_level_rounds,
       count(*) FILTER (moment = 1) AS in_level_rounds,
       count(*) FILTER (moment = 3) AS other_rounds, count(*) AS total_rounds,
       sum(attempts_to_win)::BIGINT AS attempts_to_win, sum(moves_used)::BIGINT AS moves_used,
       sum(moves)::BIGINT AS moves_remaining, sum(items_cleared) AS items_cleared,
       sum(reshuffle) AS reshuffle, avg(mean_fps) AS mean_fps,
       avg(round_duration_min) AS round_duration_min
FROM moments_of_all_dates
JOIN moves_labels ON moves IS NOT DISTINCT FROM moves_remaining_group
GROUP BY ALL
