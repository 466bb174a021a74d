-- needs: dashboard_apps
SELECT application_cd, round_start_dt, count(DISTINCT account_id) AS dau,
       count(DISTINCT account_id) FILTER (payer_ind = 1) AS paying_dau
FROM rounds
JOIN dashboard_apps USING (application_cd)
GROUP BY ALL
