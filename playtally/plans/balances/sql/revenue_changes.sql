-- needs: member_rows
WITH readings AS (
    SELECT application_family, account_id, activity_dt, max(lifetime_gross_revenue) AS total,
           max(max_level_cd) AS level
    FROM member_rows
    GROUP BY ALL
)
SELECT now.application_family, now.account_id, now.activity_dt, now.level,
       max(now.total) - arg_max(earlier.total, earlier.activity_dt)
           FILTER (earlier.total IS NOT NULL) AS change,
       max(earlier.total) <= 0 AS never_paid, max(now.activity_dt - earlier.activity_dt) AS age_days
FROM readings now
LEFT JOIN readings earlier
  ON earlier.application_family = now.application_family AND earlier.account_id = now.account_id
 AND earlier.activity_dt < now.activity_dt
GROUP BY ALL
