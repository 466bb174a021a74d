-- needs: metrics_of_all_dates, daily_level_players
SELECT m.* EXCLUDE (as_written), p.daily_level_players
FROM metrics_of_all_dates m
JOIN daily_level_players p USING (
    application_cd, round_start_dt, payer_ind, room_location, room_name, room_order,
    main_content_ind
)
WHERE as_written
