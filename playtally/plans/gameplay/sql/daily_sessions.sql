-- needs: dashboard_apps
SELECT application_cd, account_id, * EXCLUDE (application_cd, account_id)
FROM sessions
SEMI JOIN dashboard_apps USING (application_cd)
WHERE session_dt = DATE '2022-08-07'
