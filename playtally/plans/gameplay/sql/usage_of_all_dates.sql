-- needs: delivered_uses, dashboard_apps, item_catalog
SELECT application_cd, account_id, activity_dt, action, operation_moment,
       resource_cd AS debited_resource_col, resource_cd, resource_group_type_cd
FROM delivered_uses
JOIN dashboard_apps USING (application_cd)
JOIN item_catalog USING (application_cd, resource_cd)
