-- needs: dashboard_apps
SELECT round_uuid, application_cd, round_start_dt
FROM rounds
JOIN dashboard_apps USING (application_cd)
