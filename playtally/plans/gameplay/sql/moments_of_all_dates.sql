-- needs: facts_of_all_dates, usage_of_all_dates
-- Each matched round twice: measured from its previous round and, as_written, from its next one.
WITH once AS (
    FROM facts_of_all_dates
    QUALIFY daily_round_number = min(daily_round_number) OVER (PARTITION BY round_uuid)
), neighboured AS (
    SELECT *, lag(coalesce(round_end_dttm, round_start_dttm)) OVER played AS previous_over,
           lead(coalesce(round_end_dttm, round_start_dttm)) OVER played AS next_over
    FROM once
    WINDOW played AS (PARTITION BY round_start_dt, application_cd, account_id
                      ORDER BY round_start_dttm, round_uuid)
), timed AS (
    SELECT round_uuid, as_written,
           bool_or(round_start_dttm < u.operation_moment AND u.operation_moment < round_end_dttm)
               AS during,
           bool_or(u.operation_moment <= round_start_dttm
                   AND (daily_round_number = 1
                        OR u.operation_moment > if(as_written, next_over, previous_over))) AS ahead
    FROM (SELECT *, unnest([false, true]) AS as_written FROM neighboured) r
    JOIN (FROM sessions SEMI JOIN dashboard_apps USING (application_cd)) s
      ON s.session_uuid = r.session_uuid AND s.account_id = r.account_id
     AND s.session_dt = r.round_start_dt
     AND upper(s.application_family_name) = upper(r.application_family_name)
    LEFT JOIN usage_of_all_dates u
      ON u.application_cd = r.application_cd AND u.account_id = r.account_id
     AND u.activity_dt = r.round_start_dt
     AND s.session_start_dttm <= u.operation_moment AND u.operation_moment <= s.session_end_dttm
    GROUP BY ALL
)
SELECT as_written, application_cd, application_family_name, market_cd, round_start_dt, account_id,
       payer_ind, round_uuid, room_location, room_name, room_order, main_content_ind,
       round_result_cd, if(during, 1, if(ahead, 2, 3)) AS moment, attempts_to_win,
       moves_remaining_group, moves_used, items_cleared, reshuffle, mean_fps, round_duration_min
FROM once
JOIN timed USING (round_uuid)
