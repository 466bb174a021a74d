SELECT activity_dt, account_id, application_family_name
FROM account_activity
ANTI JOIN (FROM blacklist WHERE upper(application_family) = 'MAHJONG') USING (account_id)
