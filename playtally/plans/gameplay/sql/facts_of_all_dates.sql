-- needs: parsed_rounds, dashboard_apps
SELECT application_cd, application_family_name, market_cd, round_start_dt, round_start_dttm,
       round_end_dttm,
       (row_number() OVER (PARTITION BY round_start_dt, application_cd, account_id, session_uuid
                           ORDER BY round_start_dttm, round_uuid))::INT AS daily_round_number,
       account_id, payer_ind, round_uuid, session_uuid, room_stc.location AS room_location,
       room_stc.name AS room_name, room_order, main_content_ind, round_result_cd, attempts_to_win,
       round_moves_stc.remaining AS moves_remaining_group, round_moves_stc.used AS moves_used,
       items_cleared, reshuffle, mean_fps, round_duration_min
FROM (SELECT *, unnest(range(deliveries)) FROM parsed_rounds)
JOIN dashboard_apps USING (application_cd)
