-- needs: churn_window_days, moves_labels
SELECT DATE '2022-08-07' AS date_to_process, round_start_dt, application_cd,
       application_family_name AS application_family, market_cd,
       room_stc.location AS room_location, room_stc.name AS room_name, room_order,
       if(lookup_order BETWEEN 1 AND 100000, 'Main Content', 'Side Content') AS main_content_ind,
       short_app_version_val, round_result_cd, moves_label AS moves_remaining_group, payer_ind,
       count(DISTINCT account_id) AS dau, count(*) FILTER (days_between > 7) AS d7_churned
FROM churn_window_days
JOIN moves_labels ON moves IS NOT DISTINCT FROM round_moves_stc.remaining
GROUP BY ALL
