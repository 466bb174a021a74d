-- needs: closing_rounds
SELECT grouping(application_cd, market_cd, payer_ind, short_app_version_val)::INT AS rolled_up,
       application_cd, market_cd, payer_ind, short_app_version_val, count(*) AS player_days,
       count(DISTINCT account_id) AS accounts, count(*) FILTER (churns) AS churned,
       churned / player_days AS churn_rate
FROM closing_rounds
WHERE observable
GROUP BY CUBE (application_cd, market_cd, payer_ind, short_app_version_val)
HAVING count(*) > 0
