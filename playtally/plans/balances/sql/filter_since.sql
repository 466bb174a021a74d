SELECT activity_dt, account_id, application_family_name
FROM account_activity
WHERE activity_dt >= DATE '2022-05-10'
