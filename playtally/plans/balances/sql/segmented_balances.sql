-- needs: segmented_activity
SELECT activity_dt, account_id, payer_desc, vip_nd, application_family_name AS application_family,
       application_version_val, market_cd, country_stc.name AS country_name, level_bucket_desc,
       entry."group".name AS resource_group_name, entry."group".type AS resource_group_type_name,
       entry."group".usage AS usage_desc, entry.balance AS balance_qty,
       entry.dateTime::DATE AS balance_dt
FROM (SELECT *, unnest(balance_lst) AS entry FROM segmented_activity)
