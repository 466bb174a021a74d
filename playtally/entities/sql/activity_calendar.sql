SELECT generate_series(min(activity_dt), max(activity_dt), INTERVAL 1 DAY)::DATE[] AS dates
FROM account_activity
