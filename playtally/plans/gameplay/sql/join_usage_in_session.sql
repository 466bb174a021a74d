-- needs: unique_rounds, dashboard_apps, usage_of_all_dates
SELECT round_uuid,
       max(operation_moment) FILTER (operation_moment <= round_start_dttm) AS use_before,
       min(operation_moment) FILTER (operation_moment > round_start_dttm) AS use_after
FROM (FROM unique_rounds SEMI JOIN dashboard_apps USING (application_cd)) r
JOIN (FROM sessions SEMI JOIN dashboard_apps USING (application_cd)) s
  ON s.session_uuid = r.session_uuid AND s.account_id = r.account_id
 AND session_dt = round_start_dt AND upper(s.application_family_name) = application_family
LEFT JOIN usage_of_all_dates u
  ON u.application_cd = r.application_cd AND u.account_id = r.account_id
 AND activity_dt = round_start_dt
 AND session_start_dttm <= operation_moment AND operation_moment <= session_end_dttm
GROUP BY round_uuid
