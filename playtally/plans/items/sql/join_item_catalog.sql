-- needs: delivered_uses, item_catalog
SELECT application_cd, resource_cd, account_id, activity_dt, action, operation_moment,
       resource_group_type_cd
FROM delivered_uses
JOIN item_catalog USING (application_cd, resource_cd)
