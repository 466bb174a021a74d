-- needs: dashboard_apps
SELECT application_cd, round_start_dt, count(DISTINCT account_id) AS dau
FROM rounds
JOIN dashboard_apps USING (application_cd)
GROUP BY ALL
