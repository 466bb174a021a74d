SELECT *, upper(application_family_name) AS application_family,
       (SELECT max(activity_dt) FROM account_activity) AS last_observed_dt
FROM account_activity
WHERE application_family_name IS NOT NULL AND account_id IS NOT NULL
