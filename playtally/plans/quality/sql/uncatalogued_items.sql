-- needs: unique_legs, item_catalog
SELECT application_cd, resource_cd, count(*) AS legs, count(DISTINCT account_id) AS accounts,
       min(activity_dt) AS first_dt, max(activity_dt) AS last_dt
FROM unique_legs
ANTI JOIN item_catalog USING (application_cd, resource_cd)
GROUP BY ALL
